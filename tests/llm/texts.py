"""Made-up documents for the tests, odd ones included."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def words(n: int, seed: int, letters: str = "abcdefghijklmnop") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(n))


def documents() -> list[tuple]:
    shared = words(60, 1)
    long_text = words(3000, 2)
    texts = [None, "", "  \n ", "one", words(100, 3), words(100, 3), words(100, 3) + " tail", long_text,
             long_text[:9000] + " changed " + long_text[9100:], f"{words(40, 4)} {shared} {words(40, 5)}",
             f"{shared}\n{words(30, 6)}", "na " * 400, "é" * 150 + "ü" * 150, "é" * 150 + "ü" * 150, words(50, 7).upper()]
    rows = [(i, t, None if i % 5 == 4 else "xx", None if i % 4 == 3 else f"s{i % 3}", None if t is None else len(t), "old")
            for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, "no id", None, None, None, None), (4, "another text under a used id", "xx", "s1", 28, None)]


def frame(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """The documents with a column that clashes with the operators' own names."""
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
