"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and
read again before the next stage. All stages but the last return the columns of
``documents``:

1. toxicity: documents that the classifier chain finds toxic go.
2. exact_dedup: one row of each text stays.
3. near_dedup: one document of each group of near duplicates stays.
4. source_mix: documents appear as often as the mix of sources by weight takes them.
5. packing: documents become pieces of sequences of at most 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harrow.llm import corpus_jobs, exact_dedup, simhash, source_mixing, toxicity
from harrow.sources.sinks import write_table
from harrow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not toxic. Texts without words are judged like any other; without labels, all stay."""
    return toxicity.non_toxic_documents(docs, corpus_jobs.labelled(docs, read_table(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each text. All without text are one text, and NULL ids come last."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates. Texts without words are near each other."""
    return simhash.without_near_duplicates(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, with one cut short in each source. NULL sources are one source."""
    return source_mixing.mixed_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the sequences. A document without text is its end mark."""
    return corpus_jobs.packed_places(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
