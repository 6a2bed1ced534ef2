"""Texts and tables at the edges: very long repeats, huge words, other columns with the operators' own names."""

import os

import pytest

from acqflow.llm import licenses, mixing, packing, quality_model, suffix_dedup

MANY = 200_000


@pytest.mark.parametrize("filler", ["\n" * MANY, "\n\nversion 1" + ".1" * MANY, "\n# more" * MANY,
                                    "\nSPDX-License-Identifier: MIT" + " OR MIT" * 20_000])
def test_licence_beside_long_repeats(spark, filler):
    rows = [("a.txt", licenses.TEMPLATES["MIT"] + filler, 1, 2)]
    found = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string, own int, near int")).first()
    assert found.license.startswith("MIT") and (found.own, found.near) == (1, 2)


def test_huge_words_are_not_remembered():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "short " + "ab" * 50_000 + " " + "q-" * 50_000
    assert tokenizer.ids(text) == tokenizer.ids(text)
    quality_model.features("x" * 100_000, None)
    for cache in (tokenizer.words, tokenizer.parts, quality_model._CODES):
        assert max(map(len, cache), default=0) <= 64


def test_other_columns_keep_their_values(spark):
    docs = spark.createDataFrame([(1, "one", 7), (2, None, 8)], "doc_id long, text string, doc int")
    assert {(r.doc_id, r.doc) for r in suffix_dedup.without_repeats(docs).collect()} == {(1, 7), (2, 8)}
    pieces = spark.createDataFrame([(1, 0, 0, 5, 9)], "doc_id long, piece int, start long, length long, offset int")
    assert packing.pack(pieces, 10).first().offset == 0


def test_null_text_has_no_words_in_any_session(spark):
    docs = spark.createDataFrame([(None,), ("",), (" a  b",)], "text string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert [r[0] for r in docs.select(mixing.word_count("text")).collect()] == [0, 0, 2]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
