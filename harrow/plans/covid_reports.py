"""Reports on the course of the epidemic: death rates by region, waves, and reporting delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrow.operators.versions import latest_versions
from harrow.plans.covid_current import DAY, weekly_trend
from harrow.sources.tables import read_table


def _location_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case feed without aggregates of several locations."""
    return read_table(spark, data_dir, "covid_deaths").where(F.col("continent").isNotNull())


def region_death_rates(reports: DataFrame) -> DataFrame:
    """Deaths per population of every location, every continent and the world.

    Regions are summed over the same locations in both figures: those with a known number
    of deaths and a population.
    """
    peaks = reports.groupBy("location").agg(
        F.max("continent").alias("continent"), F.max("population").alias("population"), F.max("total_deaths").alias("deaths")
    )
    levels = {"location": F.col("location"), "continent": F.col("continent"), "world": F.lit("World")}
    regions = F.inline(F.array(*[F.struct(F.lit(k).alias("region_type"), v.alias("region")) for k, v in levels.items()]))
    counted = peaks.where("population > 0 AND deaths IS NOT NULL").select("population", "deaths", regions)
    return counted.groupBy("region_type", "region").agg(
        F.count(F.lit(1)).alias("location_count"), F.sum("population").alias("population"), F.sum("deaths").alias("total_deaths"),
        (F.sum("deaths") / F.sum("population") * 100).alias("percent_died"),
    )


def death_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations, continents and the world ranked by deaths per population."""
    return region_death_rates(_location_rows(spark, data_dir)).orderBy(F.desc("percent_died"))


def reporting_delays(reports: DataFrame) -> DataFrame:
    """How complete each location's figures are so many days after the day they describe.

    The last version published on a day of delay replaces the one before it, so it adds the
    difference. Summed over the location's days, and then up to each delay, these differences
    give what was known by then.
    """
    delay = F.datediff(F.col("reported_at").cast("date"), "report_date").alias("delay_days")
    versions = reports.groupBy(*DAY, delay).agg(F.max_by(F.struct("new_cases", "new_deaths"), "reported_at").alias("v"))
    of_day = Window.partitionBy(*DAY).orderBy("delay_days")
    known = lambda c: F.coalesce(F.col(f"v.{c}"), F.lit(0.0))
    added = versions.select(
        "location", "delay_days", F.lag("delay_days").over(of_day).isNull().cast("long").alias("dates"),
        *[(known(c) - F.lag(known(c), 1, 0.0).over(of_day)).alias(c) for c in ("new_cases", "new_deaths")],
    ).groupBy("location", "delay_days").agg(*[F.sum(c).alias(c) for c in ("dates", "new_cases", "new_deaths")])
    every = Window.partitionBy("location")
    upto = every.orderBy("delay_days")
    return added.select(
        "location", "delay_days", F.sum("dates").over(upto).alias("published_dates"),
        F.sum("new_cases").over(upto).alias("known_cases"), F.sum("new_deaths").over(upto).alias("known_deaths"),
        (F.sum("dates").over(upto) / F.sum("dates").over(every) * 100).alias("percent_published"),
        (F.try_divide(F.sum("new_cases").over(upto), F.sum("new_cases").over(every)) * 100).alias("percent_cases"),
    )


def covid_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of each location's daily figures by days of delay."""
    return reporting_delays(_location_rows(spark, data_dir))


def epidemic_waves(current: DataFrame, threshold: float = 50.0, pause: int = 7) -> DataFrame:
    """Waves of each location, from one row for each location and day.

    High days have at least ``threshold`` cases a week and 100,000 people. High days that are
    at most ``pause`` days apart belong to one wave, and so does every day between them.
    """
    trend = weekly_trend(current).select(*DAY, "weekly_cases_per_100k")
    high = F.when(F.col("weekly_cases_per_100k") >= threshold, F.col("report_date"))
    location = Window.partitionBy("location")
    days = location.orderBy("report_date")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    marked = current.join(trend, DAY).withColumn("high", high).withColumn("last_high", F.last("high", ignorenulls=True).over(before))
    begins = F.col("high").isNotNull() & (F.col("last_high").isNull() | (F.datediff("high", "last_high") > pause))
    numbered = marked.withColumn("last_day", F.max("report_date").over(location)).withColumn(
        "wave_number", F.sum(begins.cast("int")).over(days)
    )
    # Days after the last high day of a wave do not belong to it.
    of_wave = Window.partitionBy("location", "wave_number")
    inside = numbered.withColumn("end_date", F.max("high").over(of_wave)).where("wave_number > 0 AND report_date <= end_date")
    peak = F.struct(F.col("weekly_cases_per_100k"), -F.unix_date("report_date"))
    return inside.groupBy("location", "wave_number").agg(
        F.min("high").alias("start_date"), F.max("high").alias("end_date"),
        F.max_by("report_date", F.when(F.col("high").isNotNull(), peak)).alias("peak_date"),
        F.max(F.when(F.col("high").isNotNull(), F.col("weekly_cases_per_100k"))).alias("peak_weekly_cases_per_100k"),
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        (F.datediff(F.max("last_day"), F.max("high")) >= 7).alias("is_over"),
    ).withColumn("wave_number", F.col("wave_number").cast("int"))


def covid_waves(spark: SparkSession, data_dir: str, threshold: float = 50.0) -> DataFrame:
    """When each location's epidemic waves began, peaked and ended, and what they brought."""
    current = latest_versions(read_table(spark, data_dir, "covid_deaths"), DAY, "reported_at")
    return epidemic_waves(current.where(F.col("continent").isNotNull()), threshold)
