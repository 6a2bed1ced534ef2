"""Packing, mixing, rules, languages, quality, addresses and licences, on small made-up rows."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from acqflow.llm import language_id, license_templates, licenses, mixing, packing, quality_model, quality_rules, url_filter
from tests.llm.texts import documents, frame, words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_token_ids_equal_the_tokenizers_own():
    odd = "It's <|endoftext|> don't'll ÀÉ'S a\tb c ½²³ Σας ΑΣ İx é ́a 12'3 !'s “x” ª º µ ß ÿ × ÷ 你好 \x1c x"
    tokenizer, ours = Tokenizer.from_file(TOKENIZER), packing.WordTokenizer(TOKENIZER)
    for text in [odd, "", " \n ", *(d[1] or "" for d in documents())]:
        assert ours.ids(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_tasks_of_one_process_share_the_tokenizer():
    assert packing._tokenizer(TOKENIZER) is packing._tokenizer(TOKENIZER)


def test_packing_fills_sequences_without_gaps(spark):
    rows = packing.pack(packing.token_pieces(frame(spark), TOKENIZER, 1, 64), 64).collect()
    tokenizer, want = Tokenizer.from_file(TOKENIZER), Counter()
    for doc_id, text, *_ in documents():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        want.update((doc_id, at // 64, at, ids[at:at + 64].tobytes()) for at in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.token_ids)) for r in rows) == want
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        assert [o for o, _ in sorted(own)] == np.cumsum([0, *(n for _, n in sorted(own))])[:-1].tolist()
        assert sum(n for _, n in own) <= 64
    least = max(-(-sum(r.length for r in rows) // 64), sum(r.length > 32 for r in rows))  # no two of over half fit together
    assert len(places) <= least + 1


def test_best_fit_plan_of_many_pieces_is_small():
    counts = {n: 10**9 // n for n in range(1, 513)}
    plan = packing.best_fit_plan(counts, 512)
    assert len(plan) < 20_000
    assert plan[:, 1].max() < 1.01 * sum(n * c for n, c in counts.items()) / 512


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, words(5 + i % 9, i), None, None if i % 10 == 9 else "abc"[min(i % 10 // 2, 2)], 0, None) for i in range(3000)]
    found = mixing.with_copies(frame(spark, rows), (3, 1, 2), 1.5, 2.0).collect()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1]))
    # b has weight 1 and c weight 2; a and the null source (weight 3 each) reach twice their size.
    rest = 1.5 * sum(sizes.values()) - 2 * sizes["a"] - 2 * sizes[None]
    want = {"a": 2 * sizes["a"], None: 2 * sizes[None], "b": min(rest / 3, 2 * sizes["b"])}
    want["c"] = min(rest - want["b"], 2 * sizes["c"])
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 and r.copies <= 2
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - want[s]) < 0.1 * want[s] for s in want)
    again = mixing.mixed(frame(spark, rows), (3, 1, 2), 1.5, 2.0)
    assert Counter(r.doc_id for r in again.collect()) == Counter({r.doc_id: r.copies for r in found if r.copies})


def test_one_text_in_two_sources_follows_each_sources_rate(spark):
    rows = [(1, "one two", None, source, 0, None) for source in ("a", "b")]
    taken = Counter(r.source for r in mixing.mixed(frame(spark, rows), (3, 1), 1.5, 2.0).collect())
    assert taken == {"a": 2, "b": 1}


def test_rules_count_like_a_plain_loop(spark):
    def counts(text):
        text = text or ""
        own, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
        again = {i + k for i in range(len(own) - 4) if windows[tuple(own[i:i + 5])] > 1 for k in range(5)}
        return (len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
    found = quality_rules.with_quality(frame(spark)).collect()
    assert Counter((r.doc_id, *r[6:11]) for r in found) == Counter((d[0], *counts(d[1])) for d in documents())


def test_rules_drop_lines_and_texts(spark):
    clean = "This is a plain line with a full stop at its end.\nAnother one follows it, just as plain."
    texts = [clean, clean + "\nHome | About | Contact", "Home | News | About us | More | Even more | And more | Last one",
             "STOP!! READ!! THIS!! NOW!! OR!! ELSE!! YOU!! WILL!! REGRET!! IT!! SOON!!", None]
    rows = quality_rules.with_quality(frame(spark, [(i, t, None, None, 0, None) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.kept for r in rows} == {0: True, 1: True, 2: False, 3: False, 4: False}
    assert {r.clean_text for r in rows if r.doc_id < 2} == {clean}


def test_rules_judge_long_lines_by_their_share(spark):
    article = "The bakery on the corner sells bread, and {} on Sundays, which people come from other towns to buy. " \
              "It opened long ago, when the street had no other shop, and has hardly changed since."
    good = [article.format(x) for x in ("cookies", "javascript mugs", "tea | coffee", "log in hand")]
    good += ["यह एक साधारण वाक्य है जो किसी दुकान के बारे में है।", "یہ ایک سادہ جملہ ہے جو ایک دکان کے بارے میں ہے۔"]
    bad = ["We use cookies. Subscribe, sign up or log in to read more of it.", "Home. | About us. | Contact. | News. | More. | Sport. | Weather. | Help.",
           "one two three four five six seven eight nine ten eleven"]
    rows = [(i, t, None, None, 0, None) for i, t in enumerate([*good, *bad])]
    found = quality_rules.with_quality(frame(spark, rows)).collect()
    assert {r.doc_id: r.kept for r in found} == {i: i < len(good) for i in range(len(rows))}


def test_languages_and_spans(spark):
    letters = {"aa": "abcdefg", "bb": "mnopqrs", "ru": "абвгдеж"}
    rows = [(i, words(40, i, letters[lang]), lang, None, 0, None) for i in range(60) for lang in letters]
    model = language_id.fit(frame(spark, rows))
    mixed = words(30, 900, letters["aa"]) + " " + words(50, 901, letters["bb"])
    asked = [(1, mixed, None, None, 0, "x"), (2, words(9, 902, letters["ru"]), None, None, 0, "x"), (3, None, None, None, 0, "x"),
             (4, "123 !?", None, None, 0, "x"), (5, "", None, None, 0, "x")]
    found = {r.doc_id: r for r in language_id.with_language(frame(spark, asked), model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["bb", "ru", "und", "und", "und"]
    assert [(s.first_word, s.words, s.lang) for s in found[1].lang_spans] == [(0, 30, "aa"), (30, 50, "bb")]
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = language_id.fit(frame(spark, []))
    assert language_id.with_language(frame(spark, asked), empty).select("lang_pred").distinct().collect() == [("und",)]


def test_quality_model_separates_held_out_texts(spark):
    rows = [(i, words(60, i) if i % 2 else " ".join(w + "***" for w in words(60, i).split()), None, None, 0, None) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (3, None)], "doc_id long, label int")
    model = quality_model.fit(frame(spark, rows), labels)
    scores = {r.doc_id: r.score for r in quality_model.with_quality(frame(spark, rows), model).collect()}
    assert all((scores[i] >= 0.5) == i % 2 for i in range(300, 400))
    odd = quality_model.with_quality(frame(spark), model).collect()
    assert len(odd) == len(documents()) and all(0 <= r.score <= 1 for r in odd)


def test_pair_terms_equal_the_sum_over_pairs():
    r = np.random.default_rng(3)
    model = quality_model.FactorisationMachine(0.1, r.standard_normal(quality_model.FEATURES), r.standard_normal((quality_model.FEATURES, 8)))
    index, value = quality_model.features("some words, some more words", 27)
    pairs = sum(model.factors[a] @ model.factors[b] * x * y for i, (a, x) in enumerate(zip(index, value, strict=True))
                for b, y in list(zip(index, value, strict=True))[i + 1:])
    want = 0.1 + model.weights[index] @ value + pairs
    assert abs(model.margin(index, value, np.array([0]))[0][0] - want) < 1e-9
    assert abs(model.score("some words, some more words", 27) - 1 / (1 + np.exp(-want))) < 1e-9


def test_addresses(spark):
    listed = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.org", "/x", "block")],
                                   "host string, path string, verdict string")
    urls = {"http://WWW.Example.net/en/1?q=/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
            "https://example.net/de/": ("example.net", "/de/", "net/", "block"), "http://x.net": ("x.net", "", None, "allow"),
            "http://a.org/x#y": ("a.org", "/x", "a.org/x", "block"), "http://ba.org/x": ("ba.org", "/x", None, "allow"),
            "x.net/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, *urls])], "page_id long, url string, rule string")
    found = url_filter.judge(pages, listed).collect()
    assert len(found) == 2 * len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in found)
    assert url_filter.judge(pages, listed.limit(0)).filter("verdict = 'allow'").count() == 2 * len(urls)


def test_licences_from_notices_and_folders(spark):
    mit, gpl = licenses.TEMPLATES["MIT"], licenses.TEMPLATES["GPL-3.0"]
    files = {"a/LICENSE": f"Text.\n{mit}", "a/b/c/x.txt": "no notice", "a/d/LICENSE-2": gpl, "a/d/y.txt": "nothing",
             "a/d/z.txt": f"  {mit} ", "top.txt": "nothing", "e/f.txt": None, "e/g.txt": "a licence that nobody knows at all"}
    rows = [*files.items(), ("a/b/c/x.txt", "no notice"), (None, "nothing")]
    found = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert len(found) == len(rows)
    assert {r.path: (r.license, r.license_from) for r in found} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.txt": ("MIT", "a"), "a/d/LICENSE-2": ("GPL-3.0", "a/d/LICENSE-2"),
        "a/d/y.txt": ("GPL-3.0", "a/d"), "a/d/z.txt": ("MIT", "a/d/z.txt"), "top.txt": (None, None), "e/f.txt": (None, None),
        "e/g.txt": (None, None), None: (None, None)}


def test_licences_from_headers_and_full_texts(spark):
    holder = "Copyright (c) 2021, Jane Invented\nAll rights reserved.\n\n"  # made up for the test
    gpl = """the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version."""
    full = {name: license_templates.full_text(name) for name in ("MIT", "BSD-3-Clause", "BSD-2-Clause", "GPL-2.0", "LGPL-3.0", "Apache-2.0")}
    files = {
        **{f"{name}/LICENSE": (holder + text, name) for name, text in full.items()},
        "MIT/x.c": ("int x;", "MIT"),
        "1.txt": ("MIT License", "MIT"), "2.txt": ("Some text.\nLicensed under the MIT License. More text.", "MIT"),
        "3.txt": ("GNU GENERAL PUBLIC LICENSE", "GPL"), "4.txt": ("# SPDX-License-Identifier: MIT\nx = 1", "MIT"),
        "5.txt": ("// SPDX-License-Identifier: GPL-2.0-or-later OR Zlib", "GPL-2.0 OR Zlib"),
        "6.c": (f"/*\n * Frobnicate is free software: you can redistribute it and/or modify it under\n * {gpl.format(3)}\n */\nint x;", "GPL-3.0"),
        "7.c": (f"/*\n * This program is free software; you can redistribute it and/or modify it under\n * {gpl.format(2)}\n */\nint x;", "GPL-2.0"),
        "8.py": ("# " + (holder + license_templates.APACHE_HEADER).replace("\n", "\n# ") + "\nimport os", "Apache-2.0"),
        "9.txt": (holder, "all-rights-reserved"), "10.txt": ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        "11.txt": ("You need a driving licence and written permission to enter the yard.", None)}
    rows = [(path, text) for path, (text, _) in files.items()]
    found = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {path: license for path, (_, license) in files.items()}


def test_documents_without_any_language_stay(spark):
    rows = [(i, text, None, "s", 0, None) for i, text in enumerate(["some words", "слова", "12 !?", "", None])]
    found = corpus_pipeline.known_language(spark, frame(spark, rows), "").collect()
    assert {(r.doc_id, r.text, r.lang) for r in found} == {(0, "some words", None), (1, "слова", None)}


def test_every_stage_takes_odd_and_empty_documents(spark):
    for rows in (None, []):
        docs = frame(spark, rows)
        for name, stage in corpus_pipeline.STAGES:
            columns, docs = docs.columns, corpus_pipeline.stored(stage(spark, docs, ""), "stage")
            assert docs.columns == columns or name == "sequence packing"
        assert (docs.count() > 0) == (rows is None)
        assert docs.count() == docs.select("doc_id", "piece", "sequence_id", "offset").distinct().count()
