"""Record extraction from stored HTML pages, as a distributed map.

Each page is parsed by a Python function that sees one page at a time, so a worker
holds few pages however many a task has. Nothing is shuffled, so a business with many
pages only means more map tasks. Selection of the page columns happens before the map,
so the scan reads only the identifier and the HTML. Derived columns (URL parts, the date
label, the missing-field list) are JVM expressions applied after the map.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.functions import after_last, html_tree, page_parameter, path_segment_after
from harrow.functions.html_tree import Element, first, parse, records

# ship the parser and the functions here by value, so Python workers need no
# installed copy of this package
cloudpickle.register_pickle_by_value(html_tree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# fields that a complete review must have, in ascending order of name
REQUIRED_REVIEW_FIELDS = ["name", "review_date_original", "review_rating", "review_title", "total_reviews"]


def _per_article(pages: DataFrame, kind: str, read: Callable[[Element], object]) -> DataFrame:
    """The columns of ``pages`` but ``html``, with article_position (1-based) and ``article``: what
    ``read`` finds in each ``<article>`` of the page. Pages without any yield nothing."""

    def found(html: str | None) -> list:
        return [] if html is None else [read(article) for article in records(parse(html), "article")]

    # Not with Arrow: its batches count thousands of rows, whatever the size of the pages.
    articles = F.udf(found, f"array<{kind}>", useArrow=False)("html")
    others = [F.col(c) for c in pages.columns if c != "html"]
    return pages.select(*others, F.posexplode(articles).alias("__at", "article")).select(
        *others, (F.col("__at") + 1).alias("article_position"), "article"
    )


def html_records(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """One row per ``<article>`` of each page: page_id, article_position (1-based)
    and article_text (all its text)."""
    src = pages.select(F.col(id_column).cast("bigint").alias("page_id"), F.col(html_column).alias("html"))
    return _per_article(src, "string", lambda article: article.text()).withColumnRenamed("article", "article_text")


def _text_or_none(node):
    return None if node is None else node.text()


REVIEW_FIELD_COLUMNS = [
    "name", "review_title", "date_text", "review_rating", "total_reviews", "review_text"
]


def _raw_fields(article: Element) -> tuple:
    """The ``REVIEW_FIELD_COLUMNS`` of one review."""
    image = first(article, tag="img", inside_attribute="data-service-review-rating")
    return (
        _text_or_none(first(article, attribute="data-consumer-name-typography")),
        _text_or_none(first(article, tag="h2")),
        _text_or_none(first(article, attribute="data-service-review-date-of-experience-typography")),
        None if image is None else image.attrs.get("alt"),
        _text_or_none(first(article, attribute="data-consumer-reviews-count-typography")),
        _text_or_none(first(article, attribute="data-service-review-text-typography")),
    )


def review_fields(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per review article of each stored page.

    Columns: page_id, article_position, business (the URL path segment after
    ``/review/``), page_number (the integer ``page`` parameter, else NULL),
    name, review_title, review_date_original (text after the last ': ' of the
    date paragraph), review_rating (``alt`` of the star image), total_reviews,
    review_text, and missing_fields: the absent required fields, ascending.
    ``keep`` names columns of the page to keep, such as its URL.
    """
    more = [c for c in keep if c != "url"]
    src = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", *more, "html")
    kind = f"struct<{', '.join(f'{c}: string' for c in REVIEW_FIELD_COLUMNS)}>"
    extracted = _per_article(src, kind, _raw_fields).select("page_id", "url", *more, "article_position", "article.*")
    out = extracted.select(
        "page_id",
        "article_position",
        path_segment_after("url", "/review/").alias("business"),
        page_parameter("url", "page").alias("page_number"),
        "name",
        "review_title",
        after_last("date_text", ": ").alias("review_date_original"),
        "review_rating",
        "total_reviews",
        "review_text",
        *keep,
    )
    missing = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_REVIEW_FIELDS])
    )
    return out.withColumn("missing_fields", missing)
