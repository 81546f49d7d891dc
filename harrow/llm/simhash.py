"""Near-duplicate detection by SimHash fingerprints.

A text's words (``A-Z`` lower-cased) form shingles, and each of the fingerprint's 64
bits is the majority vote of that bit over the shingles' hashes. Texts link when
their fingerprints differ in at most ``MOST_BITS`` bits, and linked texts form components.

Links are found by the generalised pigeonhole principle. The bits are divided into
parts, each with a threshold of its own, such that any two fingerprints within the
distance differ by no more than the threshold in at least one part. Bits that vary
together go to different parts, and a dynamic programme chooses the thresholds with
the fewest expected candidates. Fingerprints that agree in a part, but for the bits its
threshold allows, meet in a bucket, where their true distance is checked.

Equal fingerprints are one node from the start. A bucket larger than ``MOST_TOGETHER``
is divided again by the bits that its key does not cover, in which its members'
distance must be just as small; so no bucket is too large for a task and no link is lost.
A bucket returns links that connect what is connected in it, never all its pairs.

Defined cases: texts without words, NULL included, have fingerprint 0; texts with fewer
words than a shingle have one shingle of all words; repeated rows are near copies of each
other; rows with a NULL id get a fingerprint and count in no component id unless all of
a component's ids are NULL; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from harrow.llm.components import component_roots
from harrow.llm.word_arrays import WHITE_SPACE, Texts, chunks
from harrow.sources.sinks import write_table

SHINGLE = 3
MOST_BITS = 2
SEED = 42
#: Fingerprints compared with each other in one bucket.
MOST_TOGETHER = 1000
#: Fingerprints from which bit statistics are estimated.
SAMPLE = 4000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fingerprints(texts: Texts, shingle: int = SHINGLE) -> np.ndarray:
    """The 64-bit fingerprint of each text."""
    starts, ends, first = texts.words()
    count = np.diff(first)
    # The words end to end with one space after each: every shingle is one slice of this.
    inside = ~WHITE_SPACE[texts.data]
    spaced = np.full(int((ends - starts).sum()) + len(starts), 0x20, dtype=np.uint8)
    lengths = ends - starts + 1
    to = np.cumsum(lengths)
    letters = np.ones(len(spaced), dtype=bool)
    letters[to - 1] = False
    spaced[letters] = _LOWER[texts.data[inside]]
    begins = to - lengths
    votes = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
    owner = np.repeat(np.arange(len(count)), votes)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(votes) - votes, votes)
    word = first[:-1][owner] + nth
    last = np.minimum(word + shingle, first[1:][owner]) - 1
    held = memoryview(spaced.tobytes())
    slices = map(held.__getitem__, map(slice, begins[word].tolist(), (to[last] - 1).tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, slices, repeat(SEED)), dtype=np.uint64, count=len(word))
    out = np.zeros(len(count), dtype=np.uint64)
    some = np.flatnonzero(votes)
    if not len(some):
        return out
    at = (np.cumsum(votes) - votes)[some]
    # Two counters of 32 bits in one number: bits b and b + 32 are summed together.
    half, low = np.uint64(0x0000000100000001), np.uint64(0xFFFFFFFF)
    for b in range(32):
        sums = np.add.reduceat((hashes >> np.uint64(b)) & half, at)
        for shift, part in ((b, sums & low), (b + 32, sums >> np.uint64(32))):
            out[some] |= (2 * part > votes[some]).astype(np.uint64) << np.uint64(shift)
    return out


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and ``fingerprint`` as a signed 64-bit number."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, "text"):
                yield pa.record_batch({"doc_id": part["doc_id"], "fingerprint": fingerprints(texts, shingle).view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(mark, f"doc_id {kind}, fingerprint long")


def bit_parts(sample: np.ndarray, count: int, free: list[int]) -> list[list[int]]:
    """Divides the ``free`` bits into ``count`` parts of equal size, keeping correlated bits apart."""
    bits = ((sample[:, None] >> np.array(free, dtype=np.uint64)) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0) if len(bits) else 0
    scale = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    alike = np.abs(bits.T @ bits / scale / scale[:, None])
    parts: list[list[int]] = [[] for _ in range(count)]
    for b in np.argsort(-alike.sum(axis=0), kind="stable"):
        room = [p for p in parts if len(p) < -(-len(free) // count)]
        min(room, key=lambda p: (alike[b, p].sum(), len(p))).append(int(b))
    return [sorted(free[b] for b in p) for p in parts]


def thresholds(sample: np.ndarray, parts: list[list[int]], total: int, most_bits: int = MOST_BITS) -> tuple[list[int], float]:
    """A threshold for each part, -1 to skip it, and the expected cost for ``total`` fingerprints.

    Two fingerprints within ``most_bits`` are within a threshold somewhere if the
    thresholds plus one add up to ``most_bits + 1``. The cost of a part is the keys it
    makes and the pairs that meet: those seen in the sample, or as many as evenly spread
    bits would give if that is more.
    """
    # The sample is in order, so what is compared is taken evenly from all of it.
    few = sample[:: max(1, -(-len(sample) // 1500))]
    costs = []
    for part in parts:
        mask = np.uint64(sum(1 << b for b in part))
        apart = np.bitwise_count((few[:, None] ^ few[None, :]) & mask)
        pairs = max(len(few) * (len(few) - 1), 1)
        row = [0.0]
        ball = keys = 1.0
        for t in range(most_bits + 1):
            if t:
                keys = keys * (len(part) - t + 1) / t
                ball += keys
            seen = (np.count_nonzero(apart <= t) - len(few)) / pairs
            row.append(total * keys + max(seen, ball / 2.0 ** len(part)) * total * total / 2)
        costs.append(row)
    best = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in enumerate(row):
                if used + t <= most_bits + 1:
                    found = (cost + more, [*chosen, t - 1])
                    step[used + t] = min(step.get(used + t, found), found)
        best = step
    cost, chosen = best[most_bits + 1]
    return chosen, cost


def bucket_masks(sample: np.ndarray, total: int, free: list[int], most_bits: int = MOST_BITS) -> list[int]:
    """Bit masks such that fingerprints within the distance agree under at least one of them."""
    if len(free) <= most_bits + 1:
        return [0]
    plans = []
    for count in range(2, most_bits + 2):
        parts = bit_parts(sample, count, free)
        chosen, cost = thresholds(sample, parts, total, most_bits)
        plans.append((cost, parts, chosen))
    _, parts, chosen = min(plans)
    return [
        sum(1 << b for b in part if b not in left_out)
        for part, t in zip(parts, chosen) if t >= 0
        for left_out in combinations(part, t)
    ]


def linked_rows(keys: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows next to each other in a bucket (equal ``keys``, in order) that
    connect all fingerprints connected within it."""
    n, apart = len(keys), 1
    left, right = [], []
    at = np.arange(n - 1)
    while len(at := at[at < n - apart]):
        at = at[keys[at] == keys[at + apart]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= most_bits]
        left.append(near)
        right.append(near + apart)
        apart += 1
    a, b = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (left, right))
    least = np.arange(n)
    while True:
        now = least.copy()
        np.minimum.at(now, b, least[a])
        np.minimum.at(now, a, least[b])
        now = now[now]
        if (now == least).all():
            break
        least = now
    moved = np.flatnonzero(least != np.arange(n))
    return moved, least[moved]


def bucket_links(members: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) within the buckets of (mask, value, fingerprint) rows."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), dtype=np.int64)

        def found(rows: np.ndarray) -> pa.RecordBatch:
            change = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
            keys = np.concatenate([[0], np.cumsum(change)])[: len(rows)]
            a, b = linked_rows(keys, rows[:, 2].copy().view(np.uint64), most_bits)
            return pa.record_batch({"a": rows[a, 2], "b": rows[b, 2]})

        for batch in batches:
            held = np.concatenate([held, np.column_stack([batch[c].to_numpy() for c in ("mask", "value", "fingerprint")])])
            # The last bucket may go on in the next batch.
            whole = np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1))
            end = whole[-1] + 1 if len(whole) else 0
            if end:
                yield found(held[:end])
                held = held[end:]
        if len(held):
            yield found(held)

    together = members.repartition("mask", "value").sortWithinPartitions("mask", "value", "fingerprint")
    return together.mapInArrow(link, "a long, b long")


def fingerprint_links(spark: SparkSession, prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``most_bits`` of each other.

    ``prints`` has one row for each distinct ``fingerprint``.
    """
    total = prints.count()
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, total // SAMPLE))) == 0)
    known = np.array(sorted(r[0] for r in sample.collect()), dtype=np.int64).view(np.uint64)
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask

    def keyed(rows: DataFrame, masks: list[int], size: int) -> DataFrame:
        """Rows under finer masks: ``masks`` are the bits that the rows agree in so far."""
        finer = F.lit(None)
        for mask in masks:
            free = [b for b in range(64) if not mask >> b & 1]
            new = F.array(*[F.lit(signed(mask | m)) for m in bucket_masks(known, size, free, most_bits)])
            finer = F.when(F.col("mask") == signed(mask), new).otherwise(finer)
        split = rows.select("fingerprint", F.explode(finer).alias("mask"))
        return split.select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("value"), "fingerprint").distinct()

    links = None
    members = write_table(spark, keyed(prints.withColumn("mask", F.lit(0).cast("long")), [0], total), "simhash_buckets")
    while True:
        sizes = write_table(spark, members.groupBy("mask", "value").count().where("count > 1"), "simhash_bucket_sizes")
        small = members.join(sizes.where(F.col("count") <= MOST_TOGETHER), ["mask", "value"], "left_semi")
        found = write_table(spark, bucket_links(small, most_bits), "simhash_links")
        links = found if links is None else links.union(found)
        large = sizes.where(F.col("count") > MOST_TOGETHER)
        masks = {r[0] % (1 << 64): r[1] for r in large.groupBy("mask").agg(F.max("count")).collect()}
        if not masks:
            return links
        rest = members.join(large, ["mask", "value"], "left_semi")
        members = write_table(spark, keyed(rest, sorted(masks), max(masks.values())), "simhash_buckets")


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS
) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest id
    reachable over links between fingerprints."""
    marked = write_table(spark, with_fingerprints(docs, shingle), "simhash_fingerprints")
    prints = write_table(spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "simhash_distinct")
    roots = component_roots(spark, fingerprint_links(spark, prints.select("fingerprint"), most_bits))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = write_table(spark, rooted.join(least, "root").select("fingerprint", "component_id"), "simhash_components")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their component, with all columns."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    staying = near_duplicate_groups(spark, docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("staying"))
    own_id = F.col(names[docs.columns.index("doc_id")])
    return docs.toDF(*names).join(staying.distinct(), own_id.eqNullSafe(F.col("staying")), "left_semi").toDF(*docs.columns)
