"""Small invented tables for the corpus operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Invented words; they stand for ordinary prose.
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("", "ne", "to") for c in ("s", "n", "l", "m", "ra", "di")]


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(words))


def odd_rows() -> list[tuple]:
    """NULLs, empty, blank and very long texts, copies, near copies and a shared passage."""
    shared = prose(1000, 60)
    base = prose(7, 400).split()
    near = [*base[:200], "changed", *base[201:]]
    return [
        (1, prose(1, 80), "en", "a"), (2, prose(1, 80).replace(" ", " \n\t", 5), "en", "a"), (3, None, None, None),
        (4, "", "en", "b"), (5, "  \n ", None, "b"), (6, "one", "de", "b"), (7, " ".join(base), "de", "c"),
        (8, " ".join(near), "de", "c"), (9, f"{prose(9, 30)} {shared} {prose(10, 5)}", "fr", "a"),
        (10, f"{shared} {prose(11, 50)}", "fr", "a"), (11, "same " * 90, "fr", None), (12, prose(12, 6000), "en", "c"),
        (13, "É\u00a0ß 好 <|endoftext|>  two  spaces\x1c", "de", "b"), (14, prose(1, 80), "en", "a"), (14, prose(1, 80), "en", "a"),
    ]


def documents(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """A documents table with extra columns whose names the operators use themselves."""
    rows = odd_rows() if rows is None else rows
    held = [(i, t, lang, s, len(t or "")) for i, t, lang, s in rows]
    df = spark.createDataFrame(held, DOCUMENTS)
    extra = {c: df["doc_id"] for c in ("group", "kept", "content", "hash", "prefix", "start", "fingerprint", "whole", "copy")}
    return df.withColumns(extra)
