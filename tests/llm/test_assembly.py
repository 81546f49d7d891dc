"""Vector search, mixing, packing, and the pipeline's stages."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from harrow.llm import packing, source_mixing, topk_search
from tests.llm.corpus import documents, odd_rows, prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_top_k(spark):
    random = np.random.default_rng(1)
    rows = [(i, random.normal(0, 0.2, 16).tolist()) for i in range(900)]
    rows += [(900 + i, rows[5][1]) for i in range(30)] + [(0, rows[0][1]), (2000, None), (2001, [None, 1.0]), (2002, [float("nan")] * 16), (2003, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "vec_id AS score", "1 AS q")
    got = defaultdict(list)
    for r in topk_search.top_k(vectors, "vec_id % 100 = 0").orderBy("query_id", "rank").collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    held = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows[:930]}
    for q in range(0, 930, 100):
        best = sorted((-int(held[q] @ v), i) for i, v in held.items() if i != q)[:10]
        assert got[q] == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert len(got) == 10
    assert topk_search.top_k(vectors.where("false"), "true").count() == 0
    assert topk_search.top_k(vectors.where("vec_id IN (1, 2, 3)"), "vec_id = 1").count() == 2


def test_bounds_leave_few_vectors_to_score():
    random = np.random.default_rng(2)
    vectors = np.floor(1024 * random.normal(0, 0.125, (2000, 64)))
    lists, asked = topk_search.SortedLists(np.arange(2000), vectors), np.arange(0, 2000, 100)
    for q, rows in zip(asked, lists.rivals(asked, vectors[asked], 10)):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert len(rows) <= 40 and set(np.argsort(-scores)[:10]) <= set(rows)
    alike = topk_search.SortedLists(np.arange(300), np.ones((300, 4)))
    assert alike.best(np.array([3]), np.ones((1, 4)), 5)[0][0].tolist() == [0, 1, 2, 4, 5]


def test_mix(spark):
    rows = [(i, prose(i, 20 + i % 50), None, s) for i in range(900) for s in [("a", "b", "b", "c", None, "b")[i % 6]]] + [(1000, "", None, "d")]
    docs = documents(spark, rows)
    got = source_mixing.mixed_sizes(spark, docs).collect()
    source, size = {r[0]: r[3] for r in rows}, {r[0]: len(r[1].split()) for r in rows}
    sizes = Counter()
    for i, n in size.items():
        sizes[source[i]] += n
    total = sum(sizes.values())
    # Weights are 1, 2, 3, 1, 2 for a, b, c, d and NULL; d is empty, so the others share its part.
    level = total / 8
    want = {"a": level, "b": 2 * level, "c": 3 * level, "d": 0, None: 2 * level}
    for s in ("a", "c", None):
        assert want[s] < 3 * sizes[s]
    taken = Counter()
    for r in got:
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 1
    mixed = source_mixing.mixed_documents(spark, docs)
    assert mixed.columns == docs.columns
    words, held = Counter(), {r[0]: r[1].split() for r in rows}
    for r in mixed.collect():
        some = r.text.split()
        assert some == held[r.doc_id][: len(some)]
        words[r.doc_id] += len(some)
    assert words == Counter({r.doc_id: r.taken for r in got if r.taken})


def test_few_documents_meet_their_target(spark):
    docs = documents(spark, [(i, prose(i, 1000 + 100 * i), None, s) for i, s in enumerate("aabbbc")] + [(9, prose(3, 1300), None, "b")] * 2)
    taken, target = Counter(), {}
    for r in source_mixing.mixed_sizes(spark, docs).collect():
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
        assert r.taken <= 3 * r.size
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)


def test_full_sources_pass_on_their_share(spark):
    totals = spark.createDataFrame([("=a", 1000), ("=b", 10), ("=c", 20)], "source_key string, source_size long")
    got = {r.source_key: r.target for r in source_mixing.source_targets(totals).collect()}
    assert got == {"=a": 940.0, "=b": 30.0, "=c": 60.0}


def test_odd_tables_mix(spark):
    assert source_mixing.mixed_sizes(spark, documents(spark)).count() == len(odd_rows())
    assert source_mixing.mixed_sizes(spark, documents(spark, [])).count() == 0
    assert source_mixing.mixed_documents(spark, documents(spark, [(1, None, None, None)])).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 5000), min_size=1, max_size=60))
def test_packing_holds_every_token_once(lengths):
    docs, sequences = defaultdict(list), defaultdict(list)
    for doc, start, n, sequence, offset in packing.pack(lengths):
        docs[doc].append((start, n))
        sequences[sequence].append((offset, n))
    for doc, n in enumerate(lengths):
        assert _gapless(docs[doc]) == n
    sizes = [_gapless(s) for s in sequences.values()]
    assert all(n <= 1024 for n in sizes)
    assert sum(1024 - n for n in sizes if n & (n - 1)) <= packing.SLACK * len(sizes)


def _gapless(parts: list[tuple[int, int]]) -> int:
    at = 0
    for start, n in sorted(parts):
        assert start == at
        at += n
    return at


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "a", "bc", "'s", "'", ".", "12", "é", "\x1c", "\x85", "\u3000", "好", "<|endoftext|>"]), max_size=14))
def test_word_ids_are_text_ids(parts):
    text, whole = "".join(parts), Tokenizer.from_file(TOKENIZER) if not _known else _known[0]
    _known[:] = [whole]
    whole.encode_special_tokens = True
    ids = np.array(whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32).tobytes()
    assert packing.worker_tokenizer(TOKENIZER).ids([text]) == [ids]


_known: list[Tokenizer] = []


@pytest.mark.parametrize("space", [" ", "\n"])
def test_long_white_space(spark, space):
    rows = [(1, f"some words{space * 2_000_000}go on", "en", "a"), (2, space * 1_000_000, "en", "a")]
    held = Tokenizer.from_file(TOKENIZER)
    held.encode_special_tokens = True
    found = defaultdict(list)
    for r in packing.packed_pieces(documents(spark, rows), TOKENIZER).collect():
        found[r.doc_id].append((r.start, bytes(r.ids)))
    for doc, text, *_ in rows:
        ids = np.array([*held.encode(text, add_special_tokens=False).ids, 0], dtype=np.uint32)
        assert b"".join(x for _, x in sorted(found[doc])) == ids.tobytes()


def test_copies_go_to_groups_of_their_own_choice(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_GROUP", 10)
    docs = documents(spark, [(i % 100, prose(i % 100, 30), "en", "a") for i in range(300)])
    groups = defaultdict(set)
    for r in packing.packed_pieces(docs, TOKENIZER).collect():
        groups[r.doc_id].add(r.group)
    assert sum(len(g) > 1 for g in groups.values()) > 80


def test_packed_documents_round_trip(spark):
    rows = [r for r in odd_rows() if r[0] != 14]
    pieces = defaultdict(list)
    for r in packing.packed_pieces(documents(spark, rows), TOKENIZER).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
    whole = Tokenizer.from_file(TOKENIZER)
    whole.encode_special_tokens = True
    for doc, text, *_ in rows:
        ids = np.frombuffer(b"".join(x[1] for x in sorted(pieces[doc])), dtype=np.uint32)
        assert ids.tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert {x[2] for x in pieces[doc]} == {len(ids)}
    assert packing.packed_pieces(documents(spark, []), TOKENIZER).count() == 0


def test_pipeline_stages(spark, tmp_path):
    import corpus_pipeline

    docs = documents(spark, [*odd_rows(), (20, f"a long gap{' ' * 1_000_000}here", "en", "b")])
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    found = {r.doc_id for r in packed.collect()}
    assert found and not found & {2, 14}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
