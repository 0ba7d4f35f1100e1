"""Date spine and date dimension for reporting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.logic import translate
from tidebook.rules import Rules

CALENDAR_START = date(2020, 1, 1)
TIME_SPINE_START = date(2018, 1, 1)
MONTHS_AHEAD = 24


def run_date(raw_invoices: DataFrame) -> DataFrame:
    """Return a single row with `run_date`, the date of the latest invoice load."""
    return raw_invoices.agg(F.to_date(F.max("loaded_at")).alias("run_date"))


def build_date_spine(
    run_date_df: DataFrame, start: date = TIME_SPINE_START
) -> DataFrame:
    """Generate one `date_day` per day from `start` (inclusive) to two years after `run_date` (exclusive)."""
    end = F.date_sub(F.add_months("run_date", MONTHS_AHEAD), 1)
    return run_date_df.select(
        F.explode(F.when(end >= start, F.sequence(F.lit(start), end))).alias("date_day")
    )


def date_dimension(run_date_df: DataFrame, rules: Rules) -> DataFrame:
    """Build the date dimension with calendar periods, day names and holidays. The fiscal year is the calendar year.

    `year_week` pairs the calendar year with the ISO week, so the last days of December can be in week 01.
    """
    spine = build_date_spine(run_date_df, CALENDAR_START)
    return spine.withColumn(
        "holiday_name", translate(F.col("date_day"), rules.holidays).cast("string")
    ).selectExpr(
        "date_day",
        "year(date_day) AS calendar_year",
        "quarter(date_day) AS calendar_quarter",
        "month(date_day) AS calendar_month",
        "date_format(date_day, 'yyyy-MM') AS year_month",
        "weekofyear(date_day) AS week_of_year",
        "format_string('%d-W%02d', year(date_day), weekofyear(date_day)) AS year_week",
        "dayofmonth(date_day) AS day_of_month",
        "dayofweek(date_day) - 1 AS day_of_week_num",
        "date_format(date_day, 'EEEE') AS day_of_week_name",
        "dayofyear(date_day) AS day_of_year",
        "weekday(date_day) >= 5 AS is_weekend",
        "holiday_name IS NOT NULL AS is_holiday",
        "holiday_name",
        "year(date_day) AS fiscal_year",
        "quarter(date_day) AS fiscal_quarter",
    )
