"""URL filter: explicit rules first, gradient-boosted trees for the rest.

A rule allows or blocks a host with its subdomains below a path prefix; the longest
rule that fits decides. URLs decided by a rule are also the labelled examples from
which boosted trees learn lexical features (lengths, depth, digit ratio, entropy,
parameter counts, suffix statistics); the trees judge the URLs that no rule fits.
Suffix statistics count all labelled URLs. The trees see a bounded number of each class,
weighted to the classes' true sizes, so verdicts do not drift as a table grows.

Defined cases: a NULL URL or one without ``://`` has an empty host and path and is
judged by the trees like any other; repeated rows are judged alike; if the rules
label only one class (or nothing), that class (or ``allow``) is the verdict; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.sampling import balanced_sample
from harrow.sources.sinks import write_table

#: (verdict, host and path prefix). Made by hand and short, so they become one expression.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: URLs of each class that the trees learn from.
EXAMPLES_PER_CLASS = 10_000
FEATURES = (
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "entropy",
    "parameters", "parameter_length", "has_fragment", "is_secure", "hyphens", "suffix_blocked", "suffix_seen",
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (``A-Z`` lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); NULL if none does."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def entropy(text: Column) -> Column:
    """Bits per character of a short ASCII-like string, by its character counts."""
    length = F.length(text).cast("double")
    chars = F.array_distinct(F.split(text, ""))
    share = lambda c: (length - F.length(F.replace(text, c, F.lit("")))) / length
    bits = F.aggregate(chars, F.lit(0.0), lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    return F.when(length > 0, bits).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the numeric features of (url, host, path) rows, but for the suffix statistics."""
    url = F.coalesce(F.col("url"), F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.withColumns({
        "suffix": F.element_at(F.split("host", r"\."), -1),
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "host_depth": count(F.col("host"), r"\."),
        "path_depth": count(F.col("path"), "/[^/]"),
        "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy(F.col("path")),
        "parameters": count(query, "[^&]+"),
        "parameter_length": F.length(query).cast("double"),
        "has_fragment": F.contains(url, F.lit("#")).cast("double"),
        "is_secure": url.startswith("https").cast("double"),
        "hyphens": count(url, "-"),
    })


def judged_urls(
    spark: SparkSession,
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    rounds: int = 10,
) -> DataFrame:
    """page_id, url, host, path, rule (NULL if none fits), verdict and, for URLs
    without a rule, ``block_score``: the trees' probability of ``block``."""
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    ruled = parsed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "url", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("by_rule")
    )
    features = lexical_features(ruled)
    decided = features.where("by_rule IS NOT NULL")
    labelled = write_table(spark, balanced_sample(decided, "page_id", "by_rule", examples_per_class), "url_examples")
    examples = {r["by_rule"]: r["count"] for r in labelled.groupBy("by_rule").count().collect()}
    if len(examples) < 2:
        only = F.lit(next(iter(examples), "allow"))
        score = (only == "block").cast("double")
        return ruled.select(
            "page_id", "url", "host", "path", "rule", F.coalesce("by_rule", only).alias("verdict"),
            F.when(F.col("rule").isNull(), score).alias("block_score"),
        )
    blocked = (F.col("by_rule") == "block").cast("double")
    counts = write_table(
        spark, decided.groupBy("suffix").agg(F.sum(blocked).alias("blocked"), F.count(F.lit(1)).alias("seen")), "url_suffixes"
    )
    all_blocked, all_seen = counts.agg(F.sum("blocked"), F.sum("seen")).first()
    # How often each host suffix was blocked, drawn towards one half, and its share of the URLs.
    suffixes = counts.select(
        "suffix", ((F.col("blocked") + 1) / (F.col("seen") + 2)).alias("suffix_blocked"),
        (F.col("seen") / all_seen).alias("suffix_seen"),
    )
    # Each example stands for as many URLs as its class has for one example.
    stands_for = F.when(F.col("by_rule") == "block", all_blocked / examples["block"]).otherwise(
        (all_seen - all_blocked) / examples["allow"]
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def vectors(rows: DataFrame) -> DataFrame:
        return assembler.transform(rows.join(suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0}))

    trees = GBTClassifier(
        featuresCol="features", labelCol="blocked", weightCol="stands_for", maxIter=rounds, maxDepth=4, stepSize=0.3,
        seed=7, maxBins=32,
    ).fit(vectors(labelled).withColumns({"blocked": blocked, "stands_for": stands_for}))
    judged = trees.transform(vectors(features))
    score = F.when(F.col("rule").isNull(), vector_to_array("probability")[1])
    verdict = F.coalesce("by_rule", F.when(F.col("prediction") > 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "url", "host", "path", "rule", verdict.alias("verdict"), score.alias("block_score"))
