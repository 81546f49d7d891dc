"""Review extraction from stored review listing pages (``review_pages``).

Pages were fetched earlier and stored with their URL, fetch time and status;
each ``<article>`` of a page is one record. Complete reviews are exported as
a headed CSV folder for analysts; records lacking a required field go to a
quarantine table with the list of what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.functions import nth_token, standardize_date
from harrow.operators.extract import html_records, review_fields as extract_review_fields
from harrow.operators.keys import join_back
from harrow.sources.csv import csv_read, csv_write
from harrow.sources.pages import missing_page_runs, page_range_scan
from harrow.sources.sinks import table_location, write_table
from harrow.sources.storage import fresh_dir
from harrow.sources.tables import read_table

REVIEW_COLUMNS = [
    "page_id",
    "article_position",
    "business",
    "page_number",
    "name",
    "review_title",
    "review_date_original",
    "review_rating",
    "total_reviews",
    "review_text",
]

# CSV header of the export, in file order, and the column each one holds
CSV_HEADER = [
    ("Name", "name"),
    ("Review_Title", "review_title"),
    ("Review_date_original", "review_date_original"),
    ("Review_Rating", "review_rating"),
    ("Total_Reviews", "total_reviews"),
    ("Review_Text", "review_text"),
    ("Page_Number", "page_number"),
    ("Business", "business"),
    ("Page_Id", "page_id"),
    ("Article_Position", "article_position"),
]

CSV_SCHEMA = (
    "Name string, Review_Title string, Review_date_original string, Review_Rating string, "
    "Total_Reviews string, Review_Text string, Page_Number int, Business string, "
    "Page_Id bigint, Article_Position int"
)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_pages")


def review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article record of every stored page, with its position and text."""
    return html_records(_pages(spark, data_dir))


def review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per review article, flagging missing required fields."""
    return extract_review_fields(_pages(spark, data_dir))


def review_page_range(
    spark: SparkSession,
    data_dir: str,
    business: str = "www.skyway-regional.example",
    first: int = 1,
    last: int = 462,
) -> DataFrame:
    """Stored pages of one business within an inclusive page range."""
    return page_range_scan(_pages(spark, data_dir), business, first, last)


def review_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages still to be fetched, as runs of page numbers with the reason."""
    return missing_page_runs(_pages(spark, data_dir))


def export_reviews(
    spark: SparkSession, pages: DataFrame, csv_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Extracts every page once, writes complete reviews as a headed CSV folder
    at ``csv_path`` and incomplete ones as a table at ``quarantine_path``.

    Returns (complete reviews as written, quarantined records).
    """
    staged = fresh_dir(spark, "review_extracted")
    extracted = write_table(spark, extract_review_fields(pages, keep=("url",)), "review_extracted", path=staged)
    complete = extracted.where(F.size("missing_fields") == 0).select(*REVIEW_COLUMNS)
    csv_write(complete.select(*[F.col(c).alias(h) for h, c in CSV_HEADER]), csv_path)
    quarantine = write_table(
        spark,
        extracted.where(F.size("missing_fields") > 0).select(
            "page_id", "article_position", "url", "missing_fields"
        ),
        "review_quarantine",
        path=quarantine_path,
    )
    return complete, quarantine


def export_path(spark: SparkSession, data_dir: str) -> str:
    """A new folder for a review CSV export of the pages in ``data_dir``."""
    return table_location(spark, "review_export_csv", data_dir)


def _export(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    return export_reviews(
        spark,
        _pages(spark, data_dir),
        csv_path or export_path(spark, data_dir),
        table_location(spark, "review_quarantine", data_dir),
    )


def review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete reviews of every stored page, saved as a headed CSV folder."""
    complete, _ = _export(spark, data_dir)
    return complete


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the export that lack a required field, with what is missing."""
    _, quarantine = _export(spark, data_dir)
    return quarantine


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """A review CSV folder read back with typed ids and snake_case columns."""
    raw = csv_read(spark, path, CSV_SCHEMA)
    return raw.select(*[F.col(h).alias(c) for h, c in CSV_HEADER]).select(*REVIEW_COLUMNS)


def review_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the reviews, then reads the CSV folder back."""
    path = export_path(spark, data_dir)
    _export(spark, data_dir, path)
    return read_review_csv(spark, path)


def rating_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per (business, star rating); the rating is the second word of
    ``review_rating`` ('Rated 4 out of 5 stars' gives '4')."""
    return reviews.groupBy("business", nth_token("review_rating", 2).alias("rating")).agg(
        F.count(F.lit(1)).alias("review_count")
    )


def review_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of star ratings per business over the exported reviews."""
    complete = extract_review_fields(_pages(spark, data_dir)).where(F.size("missing_fields") == 0)
    return rating_counts(complete)


#: What makes two sightings the same review.
REVIEW_KEY = ["business", "name", "review_title", "review_date_original", "review_rating", "review_text"]
#: What a merged review takes from its latest sighting.
LATEST = ["total_reviews", "page_number", "page_id", "article_position"]


def sightings(pages: DataFrame) -> DataFrame:
    """Every complete review of every page as a merged review that was seen once."""
    complete = extract_review_fields(pages, keep=("fetched_at",)).where(F.size("missing_fields") == 0)
    return complete.select(
        *REVIEW_KEY, *LATEST, F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"),
        F.lit(1).cast("long").alias("sightings"),
    )


def merged_reviews(seen: DataFrame) -> DataFrame:
    """One row for each review from rows that may have several, each for some of its sightings.

    The latest sighting is that of the page fetched last, then with the greatest page_id,
    then the one highest on its page. Merging merged rows again gives the same result.
    """
    order = F.struct("last_seen", "page_id", -F.col("article_position"))
    return seen.groupBy(*REVIEW_KEY).agg(
        F.max_by(F.struct(*LATEST), order).alias("latest"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.sum("sightings").alias("sightings"),
    ).select(*REVIEW_KEY, "latest.*", "first_seen", "last_seen", "sightings")


def term_ratings(reviews: DataFrame) -> DataFrame:
    """Mean stars of each business's reviews with and without each term.

    A term is a run of letters and their marks, in any letter case. Both means come from
    sums over the business's terms and over all its reviews, so no review is compared with
    a term that it lacks.
    """
    words = lambda column: F.regexp_extract_all(F.coalesce(F.col(column), F.lit("")), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    terms = F.array_distinct(F.transform(F.concat(words("review_title"), words("review_text")), F.lower))
    starred = reviews.select("business", nth_token("review_rating", 2).try_cast("int").alias("stars"), terms.alias("terms"))
    starred = starred.where("stars IS NOT NULL")
    every = starred.groupBy("business").agg(F.count(F.lit(1)).alias("all_reviews"), F.sum("stars").alias("all_stars"))
    with_term = starred.select("business", "stars", F.explode("terms").alias("term")).groupBy("business", "term").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("stars").alias("term_stars")
    )
    return join_back(with_term, every, ["business"]).select(
        "business", "term", "review_count", (F.col("term_stars") / F.col("review_count")).alias("avg_rating"),
        F.try_divide(F.col("all_stars") - F.col("term_stars"), F.col("all_reviews") - F.col("review_count")).alias("other_avg_rating"),
    )


def review_term_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words go with good and bad ratings of each business; a review seen on several pages counts once."""
    return term_ratings(merged_reviews(sightings(_pages(spark, data_dir))))


# date-of-experience text as the pages print it, e.g. "March 03, 2023"
EXPERIENCE_DATE_FORMATS = ["MMMM dd, yyyy", "MMMM d, yyyy"]


def monthly_ratings(reviews: DataFrame) -> DataFrame:
    """Reviews per business and month of experience with the mean star rating.

    The month comes from the date-of-experience text; text in another
    language or layout gives a NULL month, kept as its own group. The star
    rating is the second word of the rating text read as an integer (NULL
    when it is not one).
    """
    month = F.trunc(standardize_date("review_date_original", EXPERIENCE_DATE_FORMATS), "month")
    stars = nth_token("review_rating", 2).try_cast("int")
    return reviews.groupBy("business", month.alias("experience_month")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(stars).alias("mean_rating"),
    )


def review_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete reviews per business and month of experience, with their mean rating."""
    complete = extract_review_fields(_pages(spark, data_dir)).where(F.size("missing_fields") == 0)
    return monthly_ratings(complete)
