"""Mixing sources to target weights.

The mix has as many words as the whole table. Each source gets a share by its
weight, but never more than ``MOST_REPEATS`` times its own words; what it cannot
take goes to the other sources, again by weight.

Which documents to take is decided by thresholds on a hash of the document id, so
nothing is sorted and a rerun takes the same documents. The thresholds come from
histograms: words are summed per source and hash bucket, the bucket in which a
source's budget runs out is found, and only that bucket is summed again by finer
buckets. Of the document at which the budget runs out, the mix takes the first words, so
every source meets its target. Everything is built-in DataFrame functions.

Defined cases: NULL text has size 0; NULL sources form one source, ordered last;
repeated rows of one id are taken together; an empty table gives an empty result.
Sources without any words have target 0 and their documents are taken 0 times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrow.sources.sinks import write_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
#: Each histogram level splits a bucket into 2**LEVEL_BITS; the levels use the hash's top bits.
LEVEL_BITS = 12
LEVELS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """The source as a key that is never NULL and differs between NULL and any text."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("~"))


def hash_prefix(id_column: Column, bits: int) -> Column:
    """The top ``bits`` bits of the document's hash, as a number from 0."""
    return F.shiftrightunsigned(F.xxhash64(id_column), 64 - bits)


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to a table of (source_key, source_size), one row per source.

    A source is full at ``most_repeats`` times its size. Taken in the order in which
    sources fill up as the shared level ``target / weight`` rises, the level is right
    at the first source that it does not fill, where it is also highest. The table has one row per source,
    which is what the two windows below sort.
    """
    ordered = totals.withColumn("place", F.row_number().over(Window.orderBy("source_key")) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    full = F.col("source_size").cast("double") * most_repeats
    ranked = ordered.withColumn("weight", weight).withColumn("full", full)
    filling = Window.orderBy(F.col("full") / F.col("weight"), "source_key")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    fits = F.col("level") * F.col("weight") <= F.col("full")
    return (
        ranked.withColumn("level", level)
        .withColumn("final_level", F.max(F.when(fits, F.col("level"))).over(everyone))
        .select(
            "source_key", "source_size",
            F.least("full", F.coalesce(F.col("final_level") * F.col("weight"), F.col("full"))).alias("target"),
        )
    )


def mixing_plan(spark: SparkSession, sized: DataFrame) -> DataFrame:
    """How each source is taken, from (source_key, doc_hash_key, size) rows.

    Returns one row per source: source_key, source_size, target, ``whole`` (times that
    every document is taken) and ``below``: documents whose hash prefix of
    LEVELS * LEVEL_BITS bits is below it are taken once more. Those whose prefix equals it,
    normally one, have ``open_words`` words, of which ``rest`` are taken.
    """
    totals = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    plan = (
        source_targets(totals)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("below", F.lit(0).cast("long"))
    )
    for level in range(1, LEVELS + 1):
        plan = _refined(write_table(spark, plan, "mixing_plan"), sized, level)
    # Without a rest nothing is taken once more, not even documents without words.
    more = F.col("target") > F.col("whole") * F.col("source_size")
    return write_table(spark, plan.withColumn("below", F.when(more, F.col("below")).otherwise(0)), "mixing_plan")


def _refined(plan: DataFrame, sized: DataFrame, level: int) -> DataFrame:
    """Moves ``below`` up by whole buckets of this level as far as ``rest`` allows.

    Only documents in the bucket that the level before left open are summed.
    """
    bits = level * LEVEL_BITS
    opened = sized.withColumn("prefix", F.shiftrightunsigned("hash", 64 - bits)).join(
        plan.select("source_key", F.col("below").alias("opened")), "source_key"
    )
    if level > 1:
        opened = opened.where(F.shiftrightunsigned("prefix", LEVEL_BITS) == F.col("opened"))
    sums = opened.groupBy("source_key", "prefix").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source_key").orderBy("prefix"))
    reached = (
        sums.withColumn("upto", running)
        .join(plan.select("source_key", "rest"), "source_key")
        .groupBy("source_key")
        .agg(
            F.max(F.when(F.col("upto") <= F.col("rest"), F.struct("prefix", "upto"))).alias("taken"),
            F.min(F.when(F.col("upto") > F.col("rest"), F.struct("prefix", "upto"))).alias("next"),
        )
    )
    scaled = F.shiftleft(F.col("below"), LEVEL_BITS)
    used = F.coalesce(F.col("taken.upto"), F.lit(0))
    # The open bucket is the one in which the budget runs out; without one, all below it is taken.
    start = F.coalesce(F.col("next.prefix"), F.col("taken.prefix") + 1, scaled)
    return plan.join(reached, "source_key", "left").select(
        "source_key", "source_size", "target", "whole", (F.col("rest") - used).alias("rest"), start.alias("below"),
        (F.col("next.upto") - used).alias("open_words"),
    )


def times_taken(id_column: Column) -> Column:
    """How often the mix takes a whole document, given its source's plan columns."""
    more = hash_prefix(id_column, LEVELS * LEVEL_BITS) < F.col("below")
    return (F.col("whole") + more.cast("long")).cast("long")


def words_besides(id_column: Column, size: Column) -> Column:
    """How many words the mix takes of a document besides whole copies: its share of what is
    left where the budget runs out, else none."""
    last = hash_prefix(id_column, LEVELS * LEVEL_BITS) == F.col("below")
    # A share of doubles, since the product of both sizes could exceed 64 bits.
    share = F.least(size, F.round(F.col("rest") * (size / F.col("open_words"))).cast("long"))
    return F.when(last & (F.col("open_words") > 0), share).otherwise(F.lit(0).cast("long"))


def sized_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    return docs.select(
        F.col(id_column).alias("doc_id"),
        source_key(F.col(source)).alias("source_key"),
        F.xxhash64(F.col(id_column)).alias("hash"),
        word_count(F.col(text)).alias("size"),
    )


def mixed_sizes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document with its size, its source's size and target, and the words taken."""
    sized = write_table(spark, sized_documents(docs), "mixing_sizes")
    return sized.join(mixing_plan(spark, sized), "source_key").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * times_taken(F.col("doc_id")) + words_besides(F.col("doc_id"), F.col("size"))).alias("taken"),
    )


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it. Where it takes only
    some words of a document, they are the first ones, joined by spaces; other columns stay."""
    sized = write_table(spark, sized_documents(docs), "mixing_sizes")
    plan = mixing_plan(spark, sized).drop("source_size", "target")
    names = [f"c{i}" for i in range(len(docs.columns))]
    given = docs.toDF(*names)
    own = {c: F.col(names[i]) for i, c in enumerate(docs.columns)}
    besides = words_besides(own["doc_id"], word_count(own["text"]))
    # One entry for each copy: NULL for a whole one, else its number of words.
    copies = F.concat(
        F.array_repeat(F.lit(None).cast("long"), times_taken(own["doc_id"]).cast("int")),
        F.filter(F.array(besides), lambda words: words > 0),
    )
    some = F.array_join(F.slice(F.regexp_extract_all(own["text"], F.lit(WORD), F.lit(0)), 1, F.col("words").cast("int")), " ")
    text = names[docs.columns.index("text")]
    return (
        given.withColumn("source_key", source_key(own["source"]))
        .join(plan, "source_key")
        .withColumn("words", F.explode(copies))
        .withColumn(text, F.when(F.col("words").isNull(), own["text"]).otherwise(some))
        .select(*names)
        .toDF(*docs.columns)
    )
