"""Sharding, whitening and phrase mining against plain computations on small invented tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from harrow.llm import phrases, sharding, whitening
from harrow.llm.integer_spectrum import characteristic_polynomial, eigenvectors, largest_roots
from tests.llm.corpus import documents, prose


def test_shards_are_contiguous_gapless_and_balanced(spark):
    docs = documents(spark)
    rows = sharding.placed_rows(spark, sharding.sized_documents(docs), shards=4).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    by_shard = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.shard, r.slot)):
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
        by_shard[r.shard].append(r)
    assert len(rows) == docs.count()
    assert all([r.slot for r in held] == list(range(len(held))) for held in by_shard.values())
    ids = [r.doc_id for s in sorted(by_shard) for r in by_shard[s]]
    assert ids == sorted(ids)
    # Each document lies in the shard of its middle byte.
    total, before = sum(r.size for r in rows), 0
    for shard in sorted(by_shard):
        for r in by_shard[shard]:
            assert shard == (2 * before + r.size) * 4 // (2 * total)
            before += r.size


def test_shards_are_written_with_all_columns(spark, scratch_dir):
    docs = documents(spark, [(i if i % 5 else None, prose(i, 40), "en", "a") for i in range(60)]).withColumnRenamed("group", "shard")
    sharded = sharding.sharded_documents(spark, docs, shards=3)
    sharding.write_shards(sharded, f"{scratch_dir}/shards")
    stored = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted(map(repr, stored.select("document.*").collect())) == sorted(map(repr, docs.collect()))
    sizes = [r["sum(size)"] for r in stored.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 3 and max(sizes) - min(sizes) <= 2 * stored.agg({"size": "max"}).first()[0]


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x long")


def test_whitening_matches_a_plain_eigendecomposition(spark):
    r = np.random.default_rng(3)
    mixed = r.normal(size=(200, 6)) @ r.normal(size=(6, 6))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(mixed)] + [(900, mixed[0].tolist(), 0), (None, mixed[1].tolist(), 0)]
    odd = [(901, None, 0), (902, [], 0), (903, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (904, [float("nan")] * 6, 0), (905, [1.0] * 5, 0)]
    found, fitted = whitening.whitened_vectors(spark, vectors(spark, rows + odd), most=4)
    x = np.floor(64 * mixed.astype(np.float32).astype(float)) + 1_000_000
    x = np.unique(x, axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    weights = directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = {r.vec_id: r for r in found.collect()}
    assert set(got) == {r[0] for r in rows} and fitted.count == len(x) and fitted.identity_error < 1e-12
    assert np.allclose(fitted.explained, variances[::-1][:4] / variances.sum(), rtol=1e-9)
    for i, v in enumerate(mixed):
        own = np.floor(64 * v.astype(np.float32).astype(float)) + 1_000_000
        assert np.allclose(np.abs(got[i].whitened), np.abs((own - x.mean(axis=0)) @ weights), atol=1e-8)
        assert got[i].deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(own, x.sum(axis=0)))


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 0)], [(1, [1.0, 2.0], 0)] * 3])
def test_nothing_to_whiten(spark, rows):
    found, fitted = whitening.whitened_vectors(spark, vectors(spark, rows))
    assert found.count() == 0 and fitted is None


def test_products_of_large_entries_are_exact():
    rows = np.random.default_rng(5).integers(-(2**52), 2**52, (300, 3))
    assert (whitening.exact_products(rows) == rows.astype(object).T @ rows.astype(object)).all()


def test_repeated_and_zero_eigenvalues(spark):
    # Rows and columns of ones add 4 * 7 to one eigenvalue; the other three stay equal.
    matrix = [[7 + 5 * (i == j) if i < 4 and j < 4 else 0 for j in range(5)] for i in range(5)]
    roots = largest_roots(characteristic_polynomial(spark, matrix), 16)
    found = eigenvectors(matrix, roots)
    assert np.allclose([float(r) for r in roots], [33, 5, 5, 5], rtol=1e-15)
    assert np.allclose(found.T @ found, np.eye(4), atol=1e-15)
    assert np.allclose(np.array(matrix) @ found, found * [33, 5, 5, 5], atol=1e-13)


def plain_collocations(rows: list[tuple], least: int, most: int) -> list[tuple]:
    count, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            count.update((lang, tuple(words[i : i + k])) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    frequent = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    inner = {
        (lang, words[i : i + k])
        for (lang, words), a in frequent.items() for k in range(2, len(words)) for i in range(len(words) - k + 1)
        if a >= count[lang, words[i : i + k]]
    }
    found = defaultdict(list)
    for (lang, words), a in frequent.items():
        if (lang, words) not in inner:
            parts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
        for lang in found for rank, (score, a, phrase, left, right) in enumerate(sorted(found[lang])[:most], 1)
    )


def test_phrases_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 100)
    rows = [
        (i, f"Take  the LONG\tway home, {prose(i % 7, 12)}; É ß is. {'same ' * (i % 4)}\n{prose(i, 9)} take the long", lang, "a")
        for i in range(80) for lang in ("en", None)
    ]
    rows += [(500, None, "en", None), (501, "", "de", None), (502, " ,. \n", "en", None), (503, "same " * 3000, "en", None)]
    docs = documents(spark, rows)
    got = sorted(tuple(r) for r in phrases.collocations(spark, docs, least=10, most=400).collect())
    assert got == plain_collocations([(lang, text) for _, text, lang, _ in rows], 10, 400)
    assert any(r[2] == "take the long way home" for r in got)


def test_phrase_counts_come_from_longer_phrases_without_copies(spark):
    edges = spark.createDataFrame([("en", "a b c d", 3), ("en", "a b c e", 4), ("en", "a b", 5), ("de", "a b c", 6)], "lang string, phrase string, count long")
    counted = phrases.flow(edges, 4)
    assert {(r.lang, r.phrase): r["count"] for r in counted.collect()} == {
        ("en", "a b c d"): 3, ("en", "a b c e"): 4, ("en", "a b c"): 7, ("en", "a b"): 12, ("de", "a b c"): 6, ("de", "a b"): 6,
    }
    assert "Generate" not in counted._jdf.queryExecution().toString()


def test_no_phrases(spark):
    assert phrases.collocations(spark, documents(spark, [])).count() == 0
    assert phrases.collocations(spark, documents(spark, [(1, "a b c", "en", None)])).count() == 0
