"""Epidemic panel queries over the daily case feed (``covid_deaths``) and the
daily testing and vaccination feed (``covid_vaccinations``).

Both feeds hold one row per published report, so a (location, day) may appear
more than once (re-sent or revised reports). These queries count every row, as
the reports were published; the current-version tables are built by the
upsert jobs in ``harrow.streaming.upsert``.

Aggregate locations ("World", unions) carry a NULL continent and are left out
wherever a query says "non-aggregate".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from harrow.functions import percent_of, trimmed_bigint
from harrow.operators.keys import join_back
from harrow.operators.panel import (
    group_peak,
    panel_join,
    partition_total,
    peak_rate,
    ratio_of_sums,
    running_step_totals,
)
from harrow.operators.versions import latest_versions
from harrow.sources.catalog import create_or_replace_view, replace_session_table
from harrow.sources.tables import read_table, table_path

PANEL_KEYS = ["location", "report_date"]
# Listings are ordered by location and day; later keys only break ties, so a
# sort range can split one heavy location and day across several tasks.
LISTING_ORDER = ["location", "report_date", "reported_at"]
JOINED_ORDER = ["location", "report_date", "population", "new_vaccinations"]


def _deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "covid_deaths")


def _vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "covid_vaccinations")


def _non_aggregate(df: DataFrame) -> DataFrame:
    return df.where(F.col("continent").isNotNull())


# --- joined feeds ---------------------------------------------------------


def joined_feeds(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Case rows of non-aggregate locations joined with vaccination rows of the
    same location and day.

    Columns: continent, location, report_date, population (from the case feed),
    new_vaccinations (the original text) and vaccination_count (that text
    trimmed and read as bigint).
    """
    d = _non_aggregate(deaths).select("continent", "location", "report_date", "population")
    v = vaccinations.select(
        "location",
        "report_date",
        "new_vaccinations",
        trimmed_bigint("new_vaccinations").alias("vaccination_count"),
    )
    return panel_join(d, v, PANEL_KEYS)


def joined_day_totals(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """(location, report_date, day_total): the vaccinations of each day's joined rows.

    A day's joined rows hold each of its vaccination counts once per case row, so the
    day's total comes from one small aggregation of each feed, not from the joined rows.
    """
    case_rows = _non_aggregate(deaths).groupBy(*PANEL_KEYS).agg(F.count(F.lit(1)).alias("case_rows"))
    counts = vaccinations.groupBy(*PANEL_KEYS).agg(F.sum(trimmed_bigint("new_vaccinations")).alias("day_count"))
    return panel_join(case_rows, counts, PANEL_KEYS).select(*PANEL_KEYS, (F.col("case_rows") * F.col("day_count")).alias("day_total"))


def rolling_vaccinated(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Joined feeds with ``rolling_people_vaccinated``: each location's cumulative
    vaccinations up to and including the row's day."""
    per_day = joined_day_totals(deaths, vaccinations)
    totals = running_step_totals(per_day, ["location"], "report_date", "day_total", "rolling_people_vaccinated")
    return panel_join(joined_feeds(deaths, vaccinations), totals, PANEL_KEYS).select(
        "continent",
        "location",
        "report_date",
        "population",
        "new_vaccinations",
        "rolling_people_vaccinated",
    )


def coverage(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Rolling vaccinations as a percentage of population (not capped at 100)."""
    return rolling_vaccinated(deaths, vaccinations).withColumn(
        "percent_vaccinated", percent_of("rolling_people_vaccinated", "population")
    )


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative vaccinations per location by date, as a percentage of population."""
    return coverage(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def current_vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage over the latest published version of each (location, day) of
    both feeds, so re-sent and revised reports no longer multiply the
    running totals."""
    deaths = latest_versions(_deaths(spark, data_dir), PANEL_KEYS, "reported_at")
    vaccinations = latest_versions(_vaccinations(spark, data_dir), PANEL_KEYS, "reported_at")
    return coverage(deaths, vaccinations)


def rolling_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with each location's cumulative vaccinations, by location and date."""
    return rolling_vaccinated(_deaths(spark, data_dir), _vaccinations(spark, data_dir)).orderBy(
        *JOINED_ORDER, "rolling_people_vaccinated"
    )


def location_vaccination_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows, each with its location's total vaccinations over all joined days."""
    deaths, vaccinations = _deaths(spark, data_dir), _vaccinations(spark, data_dir)
    totals = partition_total(
        joined_day_totals(deaths, vaccinations), ["location"], "day_total", "total_people_vaccinated", null_safe=False
    )
    return panel_join(joined_feeds(deaths, vaccinations), totals, PANEL_KEYS).select(
        "continent",
        "location",
        "report_date",
        "population",
        "new_vaccinations",
        "total_people_vaccinated",
    ).orderBy(*JOINED_ORDER)


def population_vs_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each joined day's population and reported new vaccinations."""
    joined = joined_feeds(_deaths(spark, data_dir), _vaccinations(spark, data_dir))
    return joined.select(
        "continent", "location", "report_date", "population", "new_vaccinations"
    ).orderBy(*JOINED_ORDER)


PERCENT_POPULATION_VACCINATED = StructType(
    [
        StructField("continent", StringType()),
        StructField("location", StringType()),
        StructField("report_date", TimestampNTZType()),
        StructField("population", DecimalType(18, 0)),
        StructField("new_vaccinations", DecimalType(18, 0)),
        StructField("rolling_people_vaccinated", DecimalType(18, 0)),
    ]
)


def vaccination_coverage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage rows stored in the typed session table ``percent_population_vaccinated``.

    The table is replaced on each run: dropped, created with declared types
    (dates as midnight timestamps, numbers as decimal(18,0) rounded half away
    from zero), filled by position, then read back with the percentage.
    """
    rows = rolling_vaccinated(_deaths(spark, data_dir), _vaccinations(spark, data_dir)).select(
        "continent",
        "location",
        "report_date",
        "population",
        F.trim("new_vaccinations"),
        "rolling_people_vaccinated",
    )
    stored = replace_session_table(spark, "percent_population_vaccinated", PERCENT_POPULATION_VACCINATED, rows)
    return stored.withColumn(
        "percent_vaccinated", percent_of("rolling_people_vaccinated", "population")
    ).orderBy(*PANEL_KEYS, "new_vaccinations", "rolling_people_vaccinated")


def coverage_view_sql(deaths_path: str, vaccinations_path: str) -> str:
    """SQL of the coverage view over the two feeds, stored by path so that each
    read lists the files again and sees newly added rows."""
    return f"""
    WITH case_days AS (
      SELECT location, report_date, COUNT(*) AS case_rows
      FROM parquet.`{deaths_path}` WHERE continent IS NOT NULL GROUP BY location, report_date
    ), vaccination_days AS (
      SELECT location, report_date,
             SUM(CASE WHEN trim(new_vaccinations) IS NOT NULL
                       AND try_cast(trim(new_vaccinations) AS BIGINT) IS NULL
                      THEN raise_error(concat('cannot cast to bigint: ', trim(new_vaccinations)))
                      ELSE try_cast(trim(new_vaccinations) AS BIGINT) END) AS day_count
      FROM parquet.`{vaccinations_path}` GROUP BY location, report_date
    ), rolled AS (
      SELECT location, report_date,
             SUM(case_rows * day_count) OVER (PARTITION BY location ORDER BY report_date) AS rolling_people_vaccinated
      FROM case_days JOIN vaccination_days USING (location, report_date)
    )
    SELECT d.continent, d.location, d.report_date, d.population, v.new_vaccinations,
           r.rolling_people_vaccinated
    FROM parquet.`{deaths_path}` AS d
    JOIN parquet.`{vaccinations_path}` AS v ON d.location = v.location AND d.report_date = v.report_date
    JOIN rolled AS r ON d.location = r.location AND d.report_date = r.report_date
    WHERE d.continent IS NOT NULL
    """


def vaccination_coverage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates or replaces the view ``percent_population_vaccinated_view`` and
    reads it in full."""
    create_or_replace_view(
        spark,
        "percent_population_vaccinated_view",
        coverage_view_sql(
            table_path(data_dir, "covid_deaths"), table_path(data_dir, "covid_vaccinations")
        ),
    )
    return spark.table("percent_population_vaccinated_view")


def location_covid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-aggregate location: peaks of cases, deaths and infection
    rate, and total vaccinations as a share of population."""
    deaths = _deaths(spark, data_dir)
    peaks = (
        _non_aggregate(deaths)
        .groupBy("location")
        .agg(
            F.max("continent").alias("continent"),
            F.max("population").alias("population"),
            F.max("total_cases").alias("max_total_cases"),
            F.max("total_deaths").alias("max_total_deaths"),
            F.max(percent_of("total_cases", "population")).alias("max_percent_infected"),
        )
    )
    joined = joined_feeds(deaths, _vaccinations(spark, data_dir))
    vaccinated = joined.groupBy("location").agg(
        F.sum("vaccination_count").alias("total_people_vaccinated")
    )
    summary = join_back(peaks, vaccinated, ["location"], null_safe=False)
    return summary.select(
        "location",
        "continent",
        "population",
        "max_total_cases",
        "max_total_deaths",
        "max_percent_infected",
        "total_people_vaccinated",
        percent_of("total_people_vaccinated", "population").alias("percent_vaccinated"),
    )


# --- case feed alone --------------------------------------------------------


def covid_deaths_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the case feed, by location and report date."""
    return _deaths(spark, data_dir).orderBy(*LISTING_ORDER)


def covid_vaccinations_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the vaccination feed, by location and report date."""
    return _vaccinations(spark, data_dir).orderBy(*LISTING_ORDER)


def covid_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative and new cases, cumulative deaths and population per row."""
    return (
        _deaths(spark, data_dir)
        .orderBy(*LISTING_ORDER)
        .select("location", "report_date", "total_cases", "new_cases", "total_deaths", "population")
    )


def death_percentage_states(spark: SparkSession, data_dir: str, pattern: str = "%states%") -> DataFrame:
    """Deaths as a percentage of cases for locations matching ``pattern``, any letter case."""
    return (
        _deaths(spark, data_dir)
        .where(F.col("location").ilike(pattern))
        .orderBy(*LISTING_ORDER)
        .select(
            "location",
            "report_date",
            "total_cases",
            "total_deaths",
            percent_of("total_deaths", "total_cases").alias("death_percentage"),
        )
    )


def infection_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the population with a recorded case, per row."""
    return (
        _deaths(spark, data_dir)
        .orderBy(*LISTING_ORDER)
        .select(
            "location",
            "report_date",
            "population",
            "total_cases",
            percent_of("total_cases", "population").alias("percent_population_infected"),
        )
    )


def highest_infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations (with their population) ranked by their highest infected share."""
    return peak_rate(
        _deaths(spark, data_dir),
        ["location", "population"],
        "total_cases",
        "population",
        "highest_infection_count",
        "percent_population_infected",
    )


def death_count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-aggregate locations ranked by their highest cumulative death count."""
    return group_peak(_non_aggregate(_deaths(spark, data_dir)), ["location"], "total_deaths", "total_death_count")


def death_count_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continents ranked by the highest death count reached by any of their locations."""
    return group_peak(_non_aggregate(_deaths(spark, data_dir)), ["continent"], "total_deaths", "total_death_count")


def daily_numbers(deaths: DataFrame) -> DataFrame:
    """Worldwide daily sums of new cases and deaths and the death percentage."""
    return ratio_of_sums(
        _non_aggregate(deaths),
        ["report_date"],
        "new_deaths",
        "new_cases",
        "total_deaths",
        "total_cases",
        "death_percentage",
    ).select("report_date", "total_cases", "total_deaths", "death_percentage")


def global_daily_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide daily new cases, new deaths and death percentage, by date."""
    return daily_numbers(_deaths(spark, data_dir)).orderBy("report_date")
