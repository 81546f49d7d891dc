"""The corpus operators over whole tables, with production parameters.

Each job takes (spark, data_dir), a folder of ``<table>.parquet``, and returns a
DataFrame with one row for each row, or piece, of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm import (
    exact_dedup, language_id, packing, phrases, quality, sharding, simhash, source_mixing, substring_dedup, topk_search,
    toxicity, url_filter, whitening,
)
from harrow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of labelled documents with their labels."""
    return docs.select("doc_id", "text").join(labels.select("doc_id", "quality", "toxic"), "doc_id")


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every hundredth vector."""
    return topk_search.top_k(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probabilities of being junk and toxic, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.toxicity_scores(docs, labelled_documents(spark, data_dir))
    return scores.selectExpr("doc_id", "junk AS junk_score", "toxic AS toxic_score", f"toxic > {toxicity.THRESHOLD} AS toxic")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that repeat in the table."""
    left = substring_dedup.without_repeats(spark, read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences: where each piece lies, and a checksum of its ids."""
    return packed_places(read_table(spark, data_dir, "documents"))


def packed_places(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The packed pieces of ``docs`` with ``ids_crc32`` in place of the ids themselves."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.packed_pieces(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        (F.shiftleft("group", 32) + F.col("sequence")).alias("sequence_id"), "offset",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return language_id.identified_languages(docs, "coalesce(crc32(cast(doc_id AS string)) % 4 = 2, false)")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    return source_mixing.mixed_sizes(spark, read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays for its text."""
    return exact_dedup.duplicate_report(read_table(spark, data_dir, "documents"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host and path, and whether its URL is allowed or blocked."""
    return url_filter.judged_urls(spark, read_table(spark, data_dir, "pages")).drop("url")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    return simhash.near_duplicate_groups(spark, read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected grade, its chances of the better ones, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    grades = quality.graded_texts(docs, labelled_documents(spark, data_dir))
    return grades.selectExpr("*", f"above_lowest >= {quality.LEAST_CHANCE} AS kept")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document and its place there; shards have nearly equal bytes."""
    placed = sharding.placed_rows(spark, sharding.sized_documents(read_table(spark, data_dir, "documents")))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's whitened components, one a row, with the exact deviation of its vector."""
    rows, fitted = whitening.whitened_vectors(spark, read_table(spark, data_dir, "embeddings"))
    n, explained, error = (fitted.count, fitted.explained, fitted.identity_error) if fitted else (0, [], 0.0)
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(F.array(*[F.lit(x) for x in explained]).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each lang whose words most surely belong together."""
    return phrases.collocations(spark, read_table(spark, data_dir, "documents"))
