"""Epidemic queries over the current state of the two daily feeds.

Each location and day counts once, in its latest published version, so re-sent
and revised reports change nothing but the revised figures themselves. Windows run
per location over at most one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrow.operators.versions import latest_versions
from harrow.sources.catalog import create_or_replace_view
from harrow.sources.tables import read_table, table_path

DAY = ["location", "report_date"]
THRESHOLDS = (25, 50, 75, 100)


def weekly_trend(current: DataFrame) -> DataFrame:
    """Means of the seven days up to each row's day, cases of those days per 100,000
    people, and growth against the seven days before. Missing days are skipped."""
    days = Window.partitionBy("location").orderBy(F.unix_date("report_date"))
    week, prior = days.rangeBetween(-6, 0), days.rangeBetween(-13, -7)
    return current.select(
        *DAY,
        F.avg("new_cases").over(week).alias("avg_new_cases"),
        F.avg("new_deaths").over(week).alias("avg_new_deaths"),
        (F.try_divide(F.sum("new_cases").over(week), F.col("population")) * 100000).alias("weekly_cases_per_100k"),
        F.avg("new_cases").over(prior).alias("prior"),
    ).select(
        *DAY, "avg_new_cases", "avg_new_deaths", "weekly_cases_per_100k",
        F.when(F.col("prior") > 0, F.col("avg_new_cases") / F.col("prior")).alias("case_growth"),
    )


def covid_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day averages, weekly incidence and growth for every location and day."""
    current = latest_versions(read_table(spark, data_dir, "covid_deaths"), DAY, "reported_at")
    return weekly_trend(current.where(F.col("continent").isNotNull()))


def feed_findings(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per location, day and finding: days that one feed or both lack, totals
    below an earlier one, and totals whose rise since the day before is not the daily count."""
    both = cases.select(*DAY, "total_cases", "new_cases", "total_deaths", "new_deaths", F.lit(True).alias("has_cases")).join(
        vaccinations.select(*DAY, F.lit(True).alias("has_vaccinations")), DAY, "full"
    )
    days = Window.partitionBy("location").orderBy("report_date")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    follows = F.date_add(F.lag("report_date").over(days), 1) == F.col("report_date")
    seen = both.select(
        "*",
        F.lead("report_date").over(days).alias("next_day"),
        *[F.last(f"total_{x}", ignorenulls=True).over(earlier).alias(f"last_{x}") for x in ("cases", "deaths")],
        *[F.when(follows, F.lag(f"total_{x}").over(days)).alias(f"yesterday_{x}") for x in ("cases", "deaths")],
    )

    def found(finding: str, when: Column) -> Column:
        return F.when(when, F.struct("report_date", F.lit(finding).alias("finding")))

    own = [found("no_vaccination_row", F.col("has_vaccinations").isNull()), found("no_case_row", F.col("has_cases").isNull())]
    for x in ("cases", "deaths"):
        own.append(found(f"{x}_fall", F.col(f"total_{x}") < F.col(f"last_{x}")))
        own.append(found(f"{x}_mismatch", F.col(f"total_{x}") - F.col(f"yesterday_{x}") != F.col(f"new_{x}")))
    gap = F.when(
        F.col("next_day") > F.date_add("report_date", 1),
        F.transform(
            F.sequence(F.date_add("report_date", 1), F.date_sub("next_day", 1)),
            lambda day: F.struct(day.alias("report_date"), F.lit("missing_day").alias("finding")),
        ),
    )
    every = F.concat(F.array_compact(F.array(*own)), F.coalesce(gap, F.array()))
    return seen.select("location", F.inline(every))


def covid_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is wrong with the two daily feeds, by location and day."""
    cases, vaccinations = (
        latest_versions(read_table(spark, data_dir, t), DAY, "reported_at") for t in ("covid_deaths", "covid_vaccinations")
    )
    return feed_findings(cases, vaccinations)


def milestones_sql(deaths_path: str, vaccinations_path: str) -> str:
    """SQL of the milestones view over the two feeds, stored by path."""
    thresholds = ", ".join(map(str, THRESHOLDS))
    return f"""
    WITH deaths AS (
      SELECT location, report_date, max_by(struct(continent, population), reported_at) AS latest
      FROM parquet.`{deaths_path}` GROUP BY location, report_date
    ), vaccinations AS (
      SELECT location, report_date, max_by(struct(new_vaccinations), reported_at) AS latest
      FROM parquet.`{vaccinations_path}` GROUP BY location, report_date
    ), counted AS (
      SELECT d.location, d.report_date, d.latest.population,
             CAST(CAST(trim(v.latest.new_vaccinations) AS BIGINT) AS DOUBLE) AS vaccinated
      FROM deaths AS d JOIN vaccinations AS v ON d.location = v.location AND d.report_date = v.report_date
      WHERE d.latest.continent IS NOT NULL
    ), coverage(place, day, vaccinated, share) AS (
      SELECT location, report_date, vaccinated,
             try_divide(SUM(vaccinated) OVER (PARTITION BY location ORDER BY report_date), population) * 100
      FROM counted
    ), reached AS (
      SELECT place, threshold_percent, MIN(day) FILTER (WHERE share >= threshold_percent) AS reached_date,
             MIN(day) FILTER (WHERE vaccinated > 0) AS first_day
      FROM coverage LATERAL VIEW explode(array({thresholds})) AS threshold_percent
      GROUP BY place, threshold_percent
    )
    SELECT place AS location, threshold_percent, reached_date, datediff(reached_date, first_day) AS days_needed
    FROM reached
    """


def vaccination_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each location's vaccinations first reached 25, 50, 75 and 100 percent of its
    population, stored as the view ``vaccination_milestones_view`` and read in full."""
    paths = (table_path(data_dir, t) for t in ("covid_deaths", "covid_vaccinations"))
    create_or_replace_view(spark, "vaccination_milestones_view", milestones_sql(*paths))
    return spark.table("vaccination_milestones_view")
