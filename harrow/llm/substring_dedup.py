"""Removing passages that repeat across, or within, documents.

Every word covered by a window of ``WINDOW`` consecutive words that also starts
anywhere else in the table is removed. Passages that recur whole, and windows of very
common ones, are found by counting; all other matches by FM-indexes, one per shard of
passages, with backward search over wavelet trees.

Comparing every document with every shard would grow with the square of the table,
so shards are made by content. Each window has an anchor, the run of ``ANCHOR`` words
with the smallest hash in it; equal windows have equal anchors. Consecutive windows
with one anchor form a passage, and passages are dealt to shards by anchor:

1. Only passages whose anchor occurs more than once are kept.
2. Equal passages become one, with a count; a passage that occurs twice repeats whole.
3. The different passages around one anchor are indexed and searched in its shard.
4. An anchor inside a very common passage has many different surroundings. Beyond
   ``MOST_AROUND`` of them, their windows are dealt out and counted one by one instead.

Words are any runs of bytes but ASCII white space and are compared by 64-bit hashes.
Documents are known by id and a hash of their text.

Defined cases: NULL, empty and short texts have no window and lose nothing; a repeated
row is another place where its windows start, so all of them go; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.fm_index import PassageIndex
from harrow.llm.word_arrays import Texts, chunks, ngram_hashes, passage_hashes
from harrow.sources.sinks import write_table

WINDOW = 35
ANCHOR = 8
MOST_AROUND = 200
#: Words in one index.
SHARD_WORDS = 1_000_000
#: Words of a very long text that are handled at once.
WORDS_AT_ONCE = 250_000


def anchored_passages(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Passages of a chunk of texts: text, first word in it, number of windows, anchor, content.

    ``words`` are the texts' word hashes and ``first`` the first word of each text.
    """
    count = np.maximum(np.diff(first) - WINDOW + 1, 0)
    owner = np.repeat(np.arange(len(count)), count)
    if not len(owner):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none
    window = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[:-1][owner]
    anchors = ngram_hashes(words, ANCHOR)
    # The low bits hold the place, so that the leftmost of equal anchors wins.
    places = np.uint64((1 << len(anchors).bit_length()) - 1)
    least, span = (anchors & ~places) | np.arange(len(anchors), dtype=np.uint64), WINDOW - ANCHOR + 1
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    place = (least[window] & places).astype(np.int64)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])))
    windows = np.diff(np.append(new, len(window)))
    starts = window[new]
    content = passage_hashes(words, starts, starts + windows + WINDOW - 1)
    return owner[new], starts - first[:-1][owner[new]], windows, anchors[place[new]].view(np.int64), content.view(np.int64)


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = texts.words()
    return texts.hashes(starts, ends), first


def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in chunks(batch, "text"):
            words, first = word_hashes(texts)
            # Only a text on its own is longer. A passage may be cut between its blocks of windows.
            for at in range(0, max(len(words), 1), WORDS_AT_ONCE if len(first) == 2 else len(words) + 1):
                some = words[at : at + WORDS_AT_ONCE + WINDOW - 1] if len(first) == 2 else words
                owner, start, windows, anchor, content = anchored_passages(some, np.minimum(first, len(some)))
                rows = pa.array(owner)
                yield pa.record_batch({
                    "doc_id": part["doc_id"].take(rows), "text_key": part["text_key"].take(rows),
                    "start": (start + at).astype(np.int32), "windows": windows.astype(np.int32), "anchor": anchor, "content": content,
                })


def read_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the ``wanted`` passages of each text; common ones as single windows."""
    for batch in batches:
        for part, texts in chunks(batch, "text"):
            words, first = word_hashes(texts)
            wanted = part["wanted"]
            owner = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
            fields = dict(zip(("start", "windows", "anchor", "content", "common"), wanted.flatten().flatten()))
            starts = first[owner] + fields["start"].to_numpy()
            windows = fields["windows"].to_numpy().astype(np.int64)
            common = fields["common"].to_numpy(zero_copy_only=False).astype(bool)
            whole, single = np.flatnonzero(~common), np.flatnonzero(common)
            held = [words[a : a + n + WINDOW - 1].tobytes() for a, n in zip(starts[whole], windows[whole])]
            yield _passages(fields, whole, np.zeros(len(whole)), np.zeros(len(whole)), pa.array(held, pa.binary()))
            each = np.repeat(single, windows[single])
            nth = np.arange(len(each)) - np.repeat(np.cumsum(windows[single]) - windows[single], windows[single])
            at = starts[each] + nth
            yield _passages(fields, each, nth, passage_hashes(words, at, at + WINDOW).view(np.int64), pa.nulls(len(each), pa.binary()))


def _passages(fields: dict[str, pa.Array], rows: np.ndarray, nth: np.ndarray, window: np.ndarray, words: pa.Array) -> pa.RecordBatch:
    at = pa.array(rows)
    return pa.record_batch({
        "anchor": fields["anchor"].take(at), "content": fields["content"].take(at),
        "nth": nth.astype(np.int32), "window": window.astype(np.int64), "words": words,
    })


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches passages, ordered by anchor, in indexes that hold whole anchors.

    Returns a bit for each window of a passage that repeats in another one.
    """
    held: list[pa.RecordBatch] = []

    def found(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        words = [np.frombuffer(w, dtype=np.uint64) for w in rows["words"].to_pylist()]
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        longest = PassageIndex(np.concatenate(words), lengths).repeated_lengths(np.arange(len(lengths)))
        start = np.cumsum(lengths) - lengths
        bits = np.zeros(len(lengths), dtype=np.int64)
        for nth in range(WINDOW - ANCHOR + 1):
            some = lengths >= nth + WINDOW
            bits[some] |= (longest[start[some] + nth] >= WINDOW).astype(np.int64) << nth
        return pa.record_batch({"anchor": rows["anchor"].combine_chunks(), "content": rows["content"].combine_chunks(), "repeated": bits})

    def size(rows: pa.Table) -> int:
        return rows["words"].nbytes // 8

    for batch in batches:
        held.append(batch)
        rows = pa.Table.from_batches(held)
        if size(rows) > SHARD_WORDS:
            anchors = rows["anchor"].to_numpy()
            end = int(np.searchsorted(anchors, anchors[-1]))
            if end:
                yield found(rows.slice(0, end))
                held = rows.slice(end).combine_chunks().to_batches()
    if held and sum(b.num_rows for b in held):
        yield found(pa.Table.from_batches(held))


def remove_marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its ``marks``' windows, joined by single spaces."""
    for batch in batches:
        for part, texts in chunks(batch, "text"):
            starts, ends, first = texts.words()
            marks = part["marks"].fill_null([])
            owner = np.repeat(np.arange(part.num_rows), marks.value_lengths().to_numpy(zero_copy_only=False))
            start, bits = (x.to_numpy().astype(np.int64) for x in marks.flatten().flatten())
            covered = np.zeros(len(starts) + 1, dtype=np.int32)
            for nth in range(WINDOW - ANCHOR + 1):
                at = (first[owner] + start + nth)[(bits >> nth & 1).astype(bool)]
                np.add.at(covered, at, 1)
                np.add.at(covered, at + WINDOW, -1)
            kept = np.cumsum(covered, dtype=np.int32)[:-1] == 0
            total = np.diff(first)
            left = np.add.reduceat(np.append(kept, False), first[:-1], dtype=np.int64) * (total > 0)
            yield pa.record_batch({
                "doc_id": part["doc_id"], "n_words": total.astype(np.int64), "n_removed": (total - left).astype(np.int64),
                "kept_text": joined_words(texts, starts[kept], ends[kept], left),
            })


def joined_words(texts: Texts, starts: np.ndarray, ends: np.ndarray, count: np.ndarray) -> pa.Array:
    """For each text the next ``count`` words, joined by one space."""
    lengths = ends - starts + 1
    to = np.cumsum(lengths)
    data = np.full(int(to[-1]) if len(to) else 0, 0x20, dtype=np.uint8)
    for at in range(0, len(starts), WORDS_AT_ONCE):
        some = slice(at, at + WORDS_AT_ONCE)
        size, before = lengths[some] - 1, to[some] - lengths[some]
        nth = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        data[np.repeat(before, size) + nth] = texts.data[np.repeat(starts[some], size) + nth]
    bounds = np.append(0, to)[np.append(0, np.cumsum(count))]
    held = memoryview(data)
    return pa.array([str(held[a : max(a, b - 1)], "utf-8") for a, b in zip(bounds, bounds[1:])], pa.string())


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text for each row of ``docs``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    key = f"doc_id {kind}, text_key long"
    passages = write_table(spark, texts.mapInArrow(
        find_passages, f"{key}, start int, windows int, anchor long, content long"
    ), "passages")
    # What a join over very common keys needs from the other side is stored first: so it can be split.
    recurring = write_table(spark, passages.groupBy("anchor").count().where("count > 1").select("anchor"), "recurring_anchors")
    repeated = write_table(spark, passages.join(recurring, "anchor", "left_semi"), "recurring_passages")

    different = repeated.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "windows")).alias("home")
    )
    around = write_table(spark, different.groupBy("anchor").agg(F.count(F.lit(1)).alias("around")), "anchor_surroundings")
    different = write_table(spark, different.join(around, "anchor"), "different_passages")

    wanted = different.where("around > 1").groupBy("home.doc_id", "home.text_key").agg(F.collect_list(F.struct(
        "home.start", "home.windows", "anchor", "content", (F.col("around") > MOST_AROUND).alias("common")
    )).alias("wanted"))
    read = same_text(texts, wanted, "inner").select("text", "wanted").mapInArrow(
        read_passages, "anchor long, content long, nth int, window long, words binary"
    )
    read = write_table(spark, read.dropDuplicates(["anchor", "content", "nth"]), "read_passages")

    whole = different.where("copies > 1").select("anchor", "content", F.expr("shiftleft(1L, home.windows) - 1").alias("repeated"))
    shards = read.where("words IS NOT NULL").select("anchor", "content", "words").repartition("anchor")
    searched = shards.sortWithinPartitions("anchor", "content").mapInArrow(search_shards, "anchor long, content long, repeated long")
    single = read.where("words IS NULL").select("anchor", "content", "nth", "window")
    twice = write_table(spark, single.groupBy("window").count().where("count > 1").select("window"), "recurring_windows")
    counted = single.join(twice, "window", "left_semi").select("anchor", "content", F.expr("shiftleft(1L, nth)").alias("repeated"))
    found = whole.union(searched).union(counted).groupBy("anchor", "content").agg(F.bit_or("repeated").alias("repeated")).where("repeated <> 0")
    found = write_table(spark, found, "repeated_windows")

    marks = repeated.join(found, ["anchor", "content"]).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct(F.col("start").cast("long"), "repeated")).alias("marks")
    )
    return same_text(texts, marks, "left").select("doc_id", "text", "marks").mapInArrow(
        remove_marked, f"doc_id {kind}, n_words long, n_removed long, kept_text string"
    )


def same_text(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Joins by id and text key; NULL ids match each other."""
    named = other.withColumnsRenamed({"doc_id": "other_id", "text_key": "other_key"})
    return texts.join(named, F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("text_key") == F.col("other_key")), how)
