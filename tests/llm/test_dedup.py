"""Exact, substring and near-duplicate removal against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from harrow.llm import exact_dedup, simhash, substring_dedup, word_arrays
from harrow.llm.components import component_roots
from harrow.llm.fm_index import PassageIndex
from harrow.llm.word_arrays import from_arrow, span_hashes
from tests.llm.corpus import documents, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_repeats(rows: list[tuple]) -> list[tuple]:
    words = [(r[0], WORD.findall(r[1] or "")) for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for _, w in words for i in range(len(w) - 34))
    out = []
    for doc, w in words:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def local_words(texts: list[str]) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": range(len(texts)), "text_key": range(len(texts)), "text": texts})


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = prose(5, 3000)
    whole = from_arrow(pa.array([text]))
    starts, ends, _ = whole.words()
    hashes = whole.hashes(starts, ends)
    (at_once,) = substring_dedup.find_passages(iter([local_words([text])]))
    monkeypatch.setattr(word_arrays, "CHUNK_BYTES", 500)
    monkeypatch.setattr(substring_dedup, "WORDS_AT_ONCE", 700)
    assert (whole.hashes(starts, ends) == hashes).all()
    parts = list(substring_dedup.find_passages(iter([local_words([text])])))
    windows = lambda batches: [(s + i, a) for b in batches for s, n, a in zip(*(b[c].to_pylist() for c in ("start", "windows", "anchor"))) for i in range(n)]
    assert len(parts) == 5 and windows(parts) == windows([at_once]) and len(windows(parts)) == 3000 - 34
    kept = np.arange(len(starts)) % 3 > 0
    joined = substring_dedup.joined_words(whole, starts[kept], ends[kept], np.array([kept.sum()]))
    assert joined.to_pylist() == [" ".join(w for i, w in enumerate(text.split()) if i % 3)]


@pytest.mark.parametrize("most_around", [0, 200])
def test_repeated_passages(spark, monkeypatch, most_around):
    monkeypatch.setattr(substring_dedup, "MOST_AROUND", most_around)
    shared = prose(50, 40)
    rows = odd_rows() + [(100 + i, f"{prose(60 + i, 3 + i % 40)} {shared} {prose(200 + i % 5, 30)}", None, None) for i in range(40)]
    got = substring_dedup.without_repeats(spark, documents(spark, rows)).collect()
    assert sorted(map(tuple, got)) == plain_repeats(rows)


def test_no_documents(spark):
    none = documents(spark, [])
    assert substring_dedup.without_repeats(spark, none).count() == 0
    assert exact_dedup.duplicate_report(none).count() == 0
    assert exact_dedup.distinct_documents(none).count() == 0
    assert simhash.near_duplicate_groups(spark, none).count() == 0
    assert simhash.without_near_duplicates(spark, none).count() == 0


def test_extra_columns_of_any_name_and_type(spark):
    docs = documents(spark).selectExpr("*", "doc_id AS staying", "map('a', doc_id) AS tags", "array(map(doc_id, 1)) AS more")
    for left in (exact_dedup.distinct_documents(docs), simhash.without_near_duplicates(spark, docs)):
        assert left.columns == docs.columns
        assert all(r.tags == {"a": r.doc_id} and r.staying == r.doc_id for r in left.collect())


def test_long_words_with_one_pattern_differ():
    """Sums modulo 2**64 are equal for this sequence and its opposite, whatever the two letters stand for."""
    pattern = np.array([i.bit_count() & 1 for i in range(2048)], dtype=np.uint8)
    texts = from_arrow(pa.array([(pattern + 97).tobytes(), (98 - pattern).tobytes()]))
    starts, ends, _ = texts.words()
    assert len(set(texts.hashes(starts, ends).tolist())) == 2
    sums = [span_hashes(np.array(v, dtype=np.uint64)[pattern], 5, np.array([0]), np.array([2048])) for v in ([3, 8], [8, 3])]
    assert sums[0] == sums[1]


def test_matching_statistics():
    random = np.random.default_rng(3)
    for _ in range(40):
        passages = sorted({tuple(random.integers(0, 4, random.integers(1, 12)).tolist()) for _ in range(6)})
        lengths = np.array([len(p) for p in passages])
        index = PassageIndex(np.concatenate([np.array(p) for p in passages]), lengths)
        parts = Counter(p[i:j] for p in passages for i in range(len(p)) for j in range(i + 1, len(p) + 1))
        want = [max([j - i for j in range(i + 1, len(p) + 1) if parts[p[i:j]] > 1], default=0) for p in passages for i in range(len(p))]
        assert index.repeated_lengths(np.arange(len(passages))).tolist() == want


def test_exact_copies(spark):
    groups = defaultdict(list)
    for r in odd_rows():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    want = sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )
    docs = documents(spark)
    assert sorted(map(tuple, exact_dedup.duplicate_report(docs).collect())) == want
    left = exact_dedup.distinct_documents(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(ids) for ids in groups.values())
    assert left.join(docs.select("doc_id", "text"), ["doc_id", "text"]).dropDuplicates(["doc_id"]).count() >= len(groups) - 1


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict) -> dict:
    """The smallest key reachable from each key over prints at most 2 bits apart."""
    names = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(names[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
            changed, names[a] = changed or least < names[a], min(least, names[a])
    return names


def test_near_copies(spark):
    prints = {r[0]: plain_fingerprint(r[1]) for r in odd_rows()}
    names = plain_components(prints)
    got = simhash.near_duplicate_groups(spark, documents(spark)).distinct().collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", names[i]) for i in prints}
    left = simhash.without_near_duplicates(spark, documents(spark))
    assert {r.doc_id for r in left.collect()} == set(names.values())


@pytest.mark.parametrize("together", [4, 1000])
def test_links_keep_components(spark, monkeypatch, together):
    """Clusters of close fingerprints, too large for one bucket in the first case."""
    monkeypatch.setattr(simhash, "MOST_TOGETHER", together)
    random = np.random.default_rng(4)
    prints = set()
    for centre in random.integers(0, 2**63, 12):
        for _ in range(12):
            centre = int(centre) ^ sum(1 << int(b) for b in set(random.integers(0, 63, random.integers(1, 4))))
            prints.add(centre)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    roots = {r.node: r.root for r in component_roots(spark, simhash.fingerprint_links(spark, df)).collect()}
    want = plain_components({p: p for p in prints})
    assert {p: roots.get(p, p) for p in prints} == want


def test_components_of_a_chain(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b").union(spark.range(400, 410).selectExpr("id", "411L"))
    roots = component_roots(spark, links).collect()
    assert {(r.node, r.root) for r in roots} == {(i, 0) for i in range(301)} | {(i, 400) for i in range(400, 412) if i != 410}
