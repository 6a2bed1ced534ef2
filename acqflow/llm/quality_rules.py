"""Rules that clean texts line by line and reject what is left with too little."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqflow.llm.shared import SPACES

MIN_WORDS = 10
MAX_REPEATED = 20  # percent of words in repeated windows
WINDOW_WORDS = 5
MIN_KEPT = 0.5  # share of words in lines that pass
SYMBOLS = "#*$%&|<>"
# Marks of all scripts that end or part sentences. Thai and Lao have none, so their letters stand for them.
PUNCTUATION = (r"[.,:;!?…‼⁇-⁉\p{IsThai}\p{IsLao}"
               r"[\p{Po}&&[^\x{0}-\x{36F}\x{2000}-\x{206F}＂＃％＆＇＊／＠＼]]]")
MENU_WORDS = 4  # most words of a menu entry
MAX_MENU = 0.5  # share of a line's words in menu entries
MAX_BOILERPLATE = 0.1  # share of a line's words in boilerplate phrases
BOILERPLATE = (r"(?i)\b(terms of (use|service)|privacy policy|cookies?|sign up|log ?in|subscribe|javascript|"
               r"click here|powered by)\b")


def with_quality(docs: DataFrame) -> DataFrame:
    """``docs`` (text and others) with counts, base_failed, kept and clean_text.

    Base counts of a whole text: n_words; word_chars (characters in words);
    n_symbols; n_dup_lines (lines with a word that repeat an earlier line);
    n_repeat_words (words inside windows of five words that occur twice or more).
    ``base_failed``: under ten words, or over a fifth of them repeated.

    Then each line is judged alone, however long. It fails without any punctuation, as
    navigation (half its words in short parts between bars), as boilerplate (a tenth of its words
    in such phrases, so that an article may mention cookies), or as noise (runs of symbols
    or of exclamation marks on most words). Licence notices are no boilerplate.
    ``clean_text`` keeps the other lines; a text that loses over half its words
    is rejected. A null text counts as empty, is rejected and has an empty clean_text.
    All steps are column expressions on one row, so nothing is shuffled.
    """
    word = f"[^{SPACES[1:-2]}]"
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text"]
    docs = docs.drop(*names)
    whole = F.coalesce("text", F.lit(""))
    rows = (docs.withColumn("_words", F.array_remove(F.split(whole, SPACES), ""))
            .withColumn("_lines", F.filter(F.split(whole, "\n"), lambda x: x.rlike(word)))
            .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))
    step = ", ".join(f"_hashes[i + {k}]" for k in range(WINDOW_WORDS))
    rows = rows.withColumn("_windows", F.expr(
        f"if(size(_hashes) < {WINDOW_WORDS}, array(), transform(sequence(0, size(_hashes) - {WINDOW_WORDS}), i -> xxhash64({step})))"))
    # Sorted by hash, equal windows stand side by side; texts without any skip the sort.
    rows = rows.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_windows)) = size(_windows), array(), "
        "array_sort(transform(_windows, (h, i) -> struct(h, i))))"))
    rows = rows.withColumn("_repeats", F.expr(
        "filter(_sorted, (x, n) -> x.h = get(_sorted, n - 1).h OR x.h = get(_sorted, n + 1).h)"))
    repeated = F.expr(f"size(array_distinct(flatten(transform(_repeats, x -> sequence(x.i, x.i + {WINDOW_WORDS - 1})))))")

    def number_of_words(x):
        return F.size(F.array_remove(F.split(x, SPACES), ""))

    def passes(line):
        marked = F.regexp_count(line, F.lit(r"[#*$%&]{3}|!!")) * 2
        parts = F.split(line, r" \| ")
        entries = F.filter(parts, lambda x: number_of_words(x) <= MENU_WORDS)
        menu = line.rlike(r"\S \| \S") & (
            number_of_words(F.array_join(entries, " ")) >= MAX_MENU * number_of_words(F.array_join(parts, " ")))
        phrases = F.array_join(F.regexp_extract_all(line, F.lit(BOILERPLATE), 0), " ")
        boilerplate = line.rlike(BOILERPLATE) & (number_of_words(phrases) >= MAX_BOILERPLATE * number_of_words(line))
        return line.rlike(PUNCTUATION) & ~menu & ~boilerplate & (marked <= F.size(F.split(line, SPACES)))

    rows = rows.withColumn("_clean", F.filter("_lines", passes))
    n_words = F.size("_words").cast("long")
    left = F.size(F.array_remove(F.split(F.array_join("_clean", "\n"), SPACES), ""))
    rows = rows.select(
        *docs.columns, n_words.alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"), left.alias("_left"), F.array_join("_clean", "\n").alias("clean_text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (rows.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("_left") >= MIN_KEPT * F.col("n_words")))
            .select(*docs.columns, *names))
