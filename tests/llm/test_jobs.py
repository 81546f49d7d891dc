"""Every corpus job over whole tables with nulls and repeated rows: its columns, and a row for each row it is given."""

from __future__ import annotations

import pytest

from harrow.llm import corpus_jobs as jobs
from harrow.sources.tables import read_table

#: Each job with its table and the columns it returns.
EXPECTED = {
    "nearest_vectors": (None, "query_id rank vec_id score"),
    "toxic_documents": ("documents", "doc_id junk_score toxic_score toxic"),
    "repeated_passages": ("documents", "doc_id n_words n_removed kept_sha256"),
    "packed_documents": (None, "doc_id start length ids_crc32 doc_tokens sequence_id offset"),
    "document_languages": ("documents", "doc_id held_out lang_pred score"),
    "mixed_documents": ("documents", "doc_id size source_size target taken"),
    "exact_copies": ("documents", "doc_id keep_id group_size kept text_sha256"),
    "judged_pages": ("pages", "page_id host path rule verdict"),
    "near_copies": ("documents", "doc_id fingerprint component_id"),
    "document_quality": ("documents", "doc_id expected_grade kept"),
    "balanced_shards": ("documents", "doc_id size text_crc32 law shard slot grown_shard"),
    "whitened_embeddings": (None, "vec_id component n deviation whitened explained identity_error"),
    "common_phrases": (None, "lang rank phrase a l r n score"),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_covers_its_table(spark, odd, name):
    table, columns = EXPECTED[name]
    found = getattr(jobs, name)(spark, odd)
    assert set(columns.split()) <= set(found.columns)
    ids = found.select(found.columns[0]).collect()
    if table:
        given = read_table(spark, odd, table)
        key = "page_id" if table == "pages" else "doc_id"
        assert sorted(map(str, ids)) == sorted(str(r) for r in given.select(key).collect())
    else:
        assert ids


def test_every_document_is_packed(spark, odd):
    pieces = jobs.packed_documents(spark, odd)
    whole = pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    given = read_table(spark, odd, "documents").select("doc_id").distinct().count()
    assert len(whole) == given and all(r["sum(length)"] % r["max(doc_tokens)"] == 0 for r in whole)
