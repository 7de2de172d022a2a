"""Cleaning: column names, city standardization, calendar dates and sales date keys.

Each operator maps DataFrames to DataFrames and keeps every input row unless stated.
The ``*_job`` functions run an operator over the raw tables in a source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    DEFAULT_DATE_FORMAT,
    with_dateid_as_long,
    is_weekend,
    iso_week,
    parse_date_text,
)
from tillroll.sources.tables import read_table


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; values and row count are unchanged."""
    return df.toDF(*[c.lower() for c in df.columns])


def standardize_city(stores: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace each store's typed city with the lookup's standard name.

    A store row matches every lookup row whose ``rawcity`` equals its ``city``
    exactly (case, spaces and accents matter; null matches null). Each match gives
    one row; a store without a match keeps one row with a null city. The lookup is
    a small fixed map, so Spark broadcasts it when its measured size allows.
    """
    lk = lookup.select(F.col("rawcity").alias("_raw"), F.col("standardcity").alias("_std"))
    joined = stores.join(lk, stores["city"].eqNullSafe(lk["_raw"]), "left")
    others = [c for c in stores.columns if c != "city"]
    return joined.select(*others, F.col("_std").alias("city"))


def unmapped_cities(standardized: DataFrame) -> DataFrame:
    """Stores left without a standard city after :func:`standardize_city`."""
    return standardized.filter(F.col("city").isNull()).select("storeid", "storename", "region")


def parse_dates(calendar: DataFrame, fmt: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """Replace the date text with the parsed date; unparsable text becomes null."""
    return calendar.withColumn("date", parse_date_text(F.col("date"), fmt))


def invalid_dates(calendar: DataFrame, fmt: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """Calendar rows whose date is missing or does not parse, with the raw text."""
    return (calendar.filter(parse_date_text(F.col("date"), fmt).isNull())
            .select("dateid", F.col("date").alias("date_text")))


def enrich_calendar(calendar: DataFrame, fmt: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """The cleaned date dimension: parsed date, ISO week number and weekend flag.

    The supplied year, quarter, month, day and weekday pass through unchecked, and so do
    further columns.
    """
    parsed, named = parse_dates(calendar, fmt), ["dateid", "date", "year", "quarter", "month", "day", "weekday"]
    return parsed.select(
        *named, iso_week("date").alias("weeknumber"), is_weekend("date").alias("isweekend"),
        *[c for c in parsed.columns if c not in named])


def with_calendar_flags(calendar: DataFrame, fmt: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """A calendar that has ``weeknumber`` and ``isweekend``: cleaned tables pass
    through, raw ones are enriched."""
    if {"weeknumber", "isweekend"} <= set(calendar.columns):
        return calendar
    return enrich_calendar(calendar, fmt)


def dateid_to_int(batch: DataFrame, column: str = "dateid") -> DataFrame:
    """Replace a text date key by its integer and add ``valid`` (false for text that
    is not a number). See :func:`tillroll.functions.dates.dateid_text_to_long`."""
    return with_dateid_as_long(batch, column, "valid")


# ---- jobs over a source folder -------------------------------------------------------

def standardize_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores with standardized cities."""
    return standardize_city(read_table(spark, source_dir, "stores"),
                            read_table(spark, source_dir, "cities_lookup"))


def unmapped_cities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores left without a standard city."""
    return unmapped_cities(standardize_city_job(spark, source_dir))


def parse_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar row with its parsed date."""
    return parse_dates(read_table(spark, source_dir, "calendar")).select("dateid", "date")


def invalid_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar rows whose date text is missing or not a real day."""
    return invalid_dates(read_table(spark, source_dir, "calendar"))


def iso_week_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar row with the ISO week of its parsed date."""
    return enrich_calendar(read_table(spark, source_dir, "calendar")).select("dateid", "weeknumber")


def is_weekend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar row with its weekend flag."""
    return enrich_calendar(read_table(spark, source_dir, "calendar")).select("dateid", "isweekend")


def dateid_to_int_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every incoming sales line with its date key as an integer and a validity flag."""
    batch = read_table(spark, source_dir, "sales_batch").select("batch_line", "dateid")
    return dateid_to_int(batch).select("batch_line", "dateid", "valid")
