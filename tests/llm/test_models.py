"""Learned filters: accuracy on texts that were held out, and odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from harrow.llm import language_id, quality, toxicity, url_filter
from harrow.llm.text_features import collected_examples
from tests.llm.corpus import documents, prose

#: Made up for the test: words that mark a document as toxic, and signs that mark junk.
INSULTS = ["grobble", "snarfwit", "mudbrain"]


def rated(spark, n: int):
    """Documents, a third of them toxic and a third junk, with labels for those with even ids."""
    r, rows, labels = random.Random(5), [], []
    for i in range(n):
        words, kind = prose(i, r.randint(30, 300)).split(), i // 2 % 3
        if kind == 1:
            words[r.randrange(len(words))] = r.choice(INSULTS)
        rows.append((i, " ".join(w + "###" * (kind == 2) for w in words), "en", "a"))
        labels.append((i, int(kind != 2), int(kind == 1)))
    docs = documents(spark, rows)
    marks = spark.createDataFrame([x for x in labels if x[0] % 2 == 0] + [(0, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    return docs, docs.select("doc_id", "text").join(marks, "doc_id"), {x[0]: x[1:] for x in labels}


def test_toxicity_on_unlabelled_documents(spark):
    docs, labelled, truth = rated(spark, 600)
    left = {r.doc_id for r in toxicity.non_toxic_documents(docs, labelled).collect()}
    odd = [i for i in truth if i % 2]
    assert sum((i in left) == (truth[i][1] == 0) for i in odd) >= 0.97 * len(odd)
    scores = toxicity.toxicity_scores(docs, labelled).collect()
    assert sum((r.junk > 0.5) == (truth[r.doc_id][0] == 0) for r in scores if r.doc_id % 2) >= 0.97 * len(odd)


def test_copies_share_a_fold(spark):
    docs = documents(spark, [(i, prose(i % 40, 50), "en", "a") for i in range(120)])
    texts, _ = collected_examples(docs, [])
    folds = defaultdict(set)
    for start, n, fold in zip(texts.starts, texts.lengths, toxicity.content_folds(texts, 3)):
        folds[texts.bins[start : start + n].tobytes()].add(int(fold))
    assert len(folds) == 40 and all(len(f) == 1 for f in folds.values())
    assert {f for held in folds.values() for f in held} == {0, 1, 2}


def test_grades_of_unrated_documents(spark):
    docs, labelled, truth = rated(spark, 600)
    found = [r for r in quality.graded_texts(docs, labelled).collect() if r.doc_id % 2]
    grade = lambda i: 0 if truth[i][0] == 0 else 2 - truth[i][1]
    assert sum(round(r.expected_grade) == grade(r.doc_id) for r in found) >= 0.9 * len(found)
    assert sum((r.highest >= 0.5) == (grade(r.doc_id) == 2) for r in found) >= 0.95 * len(found)


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark)
    none = docs.where("false").select("doc_id", "text", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    assert toxicity.non_toxic_documents(docs, none).count() == docs.count()
    assert quality.graded_texts(docs, none).where("highest = 1").count() == docs.count()
    one = docs.select("doc_id", "text", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    assert toxicity.non_toxic_documents(docs, one).columns == docs.columns
    assert toxicity.toxicity_scores(docs.where("false"), one).count() == 0
    assert quality.graded_texts(docs, one).count() == docs.count()


def test_languages_of_held_out_documents(spark):
    endings = {"xa": "ska", "xb": "tion", "xc": "eux"}
    rows = [(i, " ".join(w + e for w in prose(i, 5 + i % 120).split()), lang, "a") for i in range(240) for lang, e in [list(endings.items())[i % 3]]]
    docs = documents(spark, [*rows, (900, None, "xa", None), (901, " 12 --", None, None), (902, "", "xb", None)])
    got = {r.doc_id: r for r in language_id.identified_languages(docs, "doc_id % 4 = 2").collect()}
    held = [r for r in rows if r[0] % 4 == 2]
    assert sum(got[r[0]].lang_pred == r[2] for r in held) >= 0.97 * len(held)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values())
    unknown = language_id.identified_languages(docs.withColumn("lang", F.lit(None).cast("string")), "false")
    assert {r.lang_pred for r in unknown.collect()} == {"und"}


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://A.Example.ORG/es/1?x=/de/", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/en/12#a", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("x://b.com/fr/", "b.com", "/fr/", "com/fr/", "allow"),
    ("http://b.com?/fr/", "b.com", "", None, None),
    ("http://org", "org", "", None, None),
    ("no address", "", "", None, None),
    (None, "", "", None, None),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    df = spark.createDataFrame([(url,)], "url string")
    h, p = url_filter.url_parts(F.col("url"))
    r = df.select(h.alias("host"), p.alias("path")).withColumn("fit", url_filter.fitting_rule(F.col("host"), F.col("path"), url_filter.RULES)).first()
    assert (r.host, r.path, r.fit and r.fit.rule, r.fit and r.fit.verdict) == (host, path, rule, verdict)


def test_urls_without_a_rule_follow_the_trees(spark):
    blocked = [f"http://shop{i}.example.org/es/{i * 7919}?a={i}&b={i}&c=1" for i in range(200)]
    allowed = [f"http://news.org/story-{prose(i, 2).replace(' ', '-')}" for i in range(200)]
    unknown = ["http://shop7.example.net/es/99182?a=4&b=8&c=1", "http://news.net/story-kas-lon", None]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed + unknown)), "page_id long, url string").withColumn("verdict", F.lit(1))
    got = {r.page_id: r for r in url_filter.judged_urls(spark, pages).collect()}
    assert [got[400].verdict, got[401].verdict] == ["block", "allow"]
    assert len(got) == 403 and {r.verdict for r in got.values()} == {"allow", "block"}
    assert url_filter.judged_urls(spark, pages.where("url IS NULL")).first().verdict == "allow"
    assert url_filter.judged_urls(spark, pages.where("false")).count() == 0


@pytest.mark.parametrize("examples_per_class", [10_000, 100])
def test_url_verdicts_do_not_depend_on_the_number_of_examples(spark, examples_per_class):
    rules = (("block", "com/b"), ("allow", "com/a"), ("allow", "org/a"))
    # Only the suffix tells these pages apart: 3 in 10 of com are blocked, none of org.
    paths = ["com/b"] * 300 + ["com/a"] * 700 + ["org/a"] * 1000 + ["com/c", "org/c"]
    urls = [f"http://site{1000 + i}.{path}" for i, path in enumerate(paths)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judged_urls(spark, pages, rules, examples_per_class).collect()}
    assert (got[2000].verdict, got[2001].verdict) == ("allow", "allow")
    assert got[2001].block_score < 0.2 < got[2000].block_score < 0.45
