"""Phrases whose words go together more often than chance would have it.

Texts are split into pieces at punctuation and line ends, and pieces into words. The
runs of ``LONGEST`` words are the edges of a weighted de Bruijn graph: an edge leads from
the phrase of its first words to that of its last. Edges are summed over all texts. Where
a piece ends, its last words begin runs that are too short for an edge; they are counted
too, as the pieces' ends. A shorter phrase occurs as often as edges, or ends, begin with
it, so all counts follow from that one table. A phrase that always goes on with the same
word, to the left or right, lies on an unbranched path, and only the longer phrase stays.

Only phrases with at least ``LEAST`` occurrences matter, and every pair of words in such a
phrase is as frequent. So words and pairs are counted first, pairs by hash only, and texts
are cut between words whose pair cannot reach the limit. A table of ``1 << BUCKET_BITS``
bits tells this for each hash: its size is fixed, and pairs that share a bit cost work,
never results.

Defined cases: NULL text counts as empty and NULL lang as ``und``; repeated rows count each
time; texts of any length are read in blocks of words; an empty table, or one without
frequent phrases, gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrow.llm.word_arrays import Texts, chunks, mix
from harrow.sources.sinks import write_table

LONGEST = 5
LEAST = 100
MOST_RANKS = 2000
UNKNOWN_LANG = "und"
BUCKET_BITS = 26
#: Words whose phrases are written out at once.
WORDS_AT_ONCE = 300_000

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _BREAK.copy()
_APART[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The lower-cased words of some texts, end to end with one space after each."""

    def __init__(self, texts: Texts, langs: list[str]):
        data = _LOWER[texts.data]
        starts, ends, first = texts.spans(~_APART[data])
        owner = np.repeat(np.arange(len(langs)), np.diff(first))
        self.langs = pa.array(langs, pa.string()).dictionary_encode()
        self.owner = owner
        seeds = np.array([zlib.crc32(lang.encode()) for lang in langs], dtype=np.uint64)
        self.hashes = mix(Texts(data, texts.bounds).hashes(starts, ends) + seeds[owner])
        piece = np.searchsorted(np.flatnonzero(_BREAK[data]), starts)
        #: Whether a word and the next one belong to one piece.
        self.joined = np.zeros(len(starts), dtype=bool)
        self.joined[:-1] = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
        self.ends = np.cumsum(ends - starts + 1)
        self.starts = self.ends - (ends - starts + 1)
        self.letters = np.full(int(self.ends[-1]) if len(starts) else 0, 0x20, dtype=np.uint8)
        inside = np.ones(len(self.letters), dtype=bool)
        inside[self.ends - 1] = False
        self.letters[inside] = data[~_APART[data]]

    def buckets(self) -> np.ndarray:
        return (self.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)

    def pair_buckets(self) -> np.ndarray:
        """The bucket of each word with the next one (of the last word: any)."""
        pairs = mix(self.hashes * np.uint64(3) + np.roll(self.hashes, -1))
        return (pairs >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)

    def counted(self, first: np.ndarray, length: np.ndarray) -> Iterator[pa.Table]:
        """(lang, phrase, count) of the phrases that begin at the words ``first`` and have ``length`` words."""
        for at in range(0, len(first), WORDS_AT_ONCE):
            begin, words = first[at : at + WORDS_AT_ONCE], length[at : at + WORDS_AT_ONCE]
            start = self.starts[begin]
            sizes = self.ends[begin + words - 1] - 1 - start
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            letters = self.letters[np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])]
            phrases = pa.Array.from_buffers(
                pa.large_string(), len(begin), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)]
            )
            table = pa.table({"lang": self.langs.take(pa.array(self.owner[begin])).cast(pa.string()), "phrase": phrases})
            yield table.group_by(["lang", "phrase"]).aggregate([([], "count_all")])


def by_chunk(docs: DataFrame, result, columns: str) -> DataFrame:
    """The Arrow tables that ``result(words)`` yields for all texts of (lang, text) rows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, "text"):
                for table in result(Words(texts, part["lang"].to_pylist())):
                    yield from table.combine_chunks().to_batches()

    return docs.mapInArrow(read, columns)


def bucket_bits(buckets: DataFrame) -> np.ndarray:
    """One bit for each possible ``bucket``, packed; set for those in the table."""
    bits = (
        buckets.groupBy(F.shiftright("bucket", 6).alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, bucket & 63))").alias("bits"))
        .toArrow()
    )
    held = np.zeros(1 << BUCKET_BITS - 6, dtype=np.int64)
    held[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return held.view(np.uint8)


def marked(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return (bits[buckets >> 3] >> (buckets & 7).astype(np.uint8) & 1).astype(bool)


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, phrase (a single word) and its number of occurrences."""

    def result(words: Words) -> Iterator[pa.Table]:
        every = np.arange(len(words.starts))
        return words.counted(every, np.ones_like(every))

    return by_chunk(docs, result, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def frequent_pair_bits(docs: DataFrame, frequent_words: DataFrame, least: int) -> np.ndarray:
    """Marks the hashes of all pairs of words that occur ``least`` times, and maybe a few more."""
    own = by_chunk(
        frequent_words.select("lang", F.col("phrase").alias("text")),
        lambda words: [pa.table({"bucket": words.buckets()})], "bucket int",
    )
    word_bits = bucket_bits(own)

    def result(words: Words) -> Iterator[pa.Table]:
        known = marked(word_bits, words.buckets())
        pairs = words.pair_buckets()[words.joined & known & np.roll(known, -1)]
        buckets, counts = np.unique(pairs, return_counts=True)
        yield pa.table({"bucket": buckets, "count": counts})

    totals = by_chunk(docs, result, "bucket int, count long").groupBy("bucket").agg(F.sum("count").alias("count"))
    return bucket_bits(totals.where(F.col("count") >= least))


def edges_and_ends(docs: DataFrame, pair_bits: np.ndarray, longest: int) -> DataFrame:
    """For each place in the texts its edge of ``longest`` words, or the fewer words (two at
    least) up to the piece's end or a pair that is not marked; equal ones are counted."""

    def result(words: Words) -> Iterator[pa.Table]:
        linked = words.joined & marked(pair_bits, words.pair_buckets())
        length, going = np.ones(len(linked), dtype=np.int64), np.ones(len(linked), dtype=bool)
        for ahead in range(longest - 1):
            going[: len(linked) - ahead] &= linked[ahead:]
            going[len(linked) - ahead :] = False
            length += going
        first = np.flatnonzero(linked)
        return words.counted(first, length[first])

    return by_chunk(docs, result, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def word_number(phrase: Column) -> Column:
    return F.length(phrase) - F.length(F.replace(phrase, F.lit(" "))) + 1


def flow(edges: DataFrame, longest: int) -> DataFrame:
    """How often each phrase of two words or more occurs: the sum of all edges and ends that begin with it.

    Each length is summed from the phrases that are one word longer and the ends of that length,
    so equal beginnings are added up before they are cut further.
    """
    ends = edges.withColumn("words", word_number(F.col("phrase")))
    counted = [ends.where(F.col("words") == longest).select("lang", "phrase", "count")]
    for words in range(longest - 1, 1, -1):
        begun = counted[-1].withColumn("phrase", F.substring_index("phrase", " ", words))
        same = begun.union(ends.where(F.col("words") == words).select(begun.columns))
        counted.append(same.groupBy("lang", "phrase").agg(F.sum("count").alias("count")))
    return reduce(DataFrame.union, counted)


def branching(phrases: DataFrame) -> DataFrame:
    """The phrases that do not always go on with one same word to the left or right."""
    longer = phrases.withColumn("words", word_number(F.col("phrase"))).where("words > 2")
    inner = longer.select("lang", "count", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")
    )).alias("phrase"))
    return phrases.join(inner, ["lang", "phrase", "count"], "left_anti")


def weakest_cuts(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Scores each phrase by the cut into two parts that speaks least for it.

    ``phrases`` and ``words`` have all parts; ``totals`` has each lang's number of words, n.
    The score is 1000 * a * n / (l * r) rounded down, in exact decimals.
    """
    counts = phrases.union(words.select(phrases.columns))
    cuts = phrases.select(
        "lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), word_number(F.col("phrase")) - 1)).alias("k"),
    ).withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(count)), ["lang", part])
    score = "cast(1000 * a AS decimal(19,0)) * cast(n AS decimal(19,0)) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))"
    return (
        cuts.join(totals, "lang")
        .withColumn("score", F.expr(score))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def collocations(
    spark: SparkSession, docs: DataFrame, longest: int = LONGEST, least: int = LEAST, most: int = MOST_RANKS
) -> DataFrame:
    """The ``most`` highest-scoring phrases of two to ``longest`` words for each lang.

    Returns lang, rank, phrase, its occurrences a, those of its two parts l and r, the
    lang's number of words n, and the score.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = write_table(spark, word_counts(texts), "phrase_words")
    frequent = words.where(F.col("count") >= least)
    pair_bits = frequent_pair_bits(texts, frequent, least)
    edges = write_table(spark, edges_and_ends(texts, pair_bits, longest), "phrase_edges")
    phrases = write_table(spark, flow(edges, longest).where(F.col("count") >= least), "phrase_counts")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    scored = weakest_cuts(phrases, frequent, totals)
    staying = branching(phrases).select("lang", "phrase")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(staying, ["lang", "phrase"])
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= most)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
