"""Forecast daily units per category and compare the forecast with actual sales."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from salesweave.errors import require_positive
from salesweave.operators.aggregates import summarize
from salesweave.plans.silver.unify import get_silver_rows

_LEVEL_DAYS = 28
_YEAR_DAYS = 364
# A weekday or seasonal factor based on this many orders is shrunk halfway toward 1.
_SHRINKAGE_PRIOR_ORDERS = 100


def forecast_units(
    sales: DataFrame, first: date, last: date, horizon: int = 28
) -> DataFrame:
    """Return daily forecast and actual units per category for ``horizon`` days after ``last``.

    The forecast is the trailing four-week mean, multiplied by a day-of-week factor and a seasonal
    factor (the change between the same weeks a year earlier). Both factors are shrunk toward 1
    when based on few orders. Only days from ``first`` to ``last`` are used for training.

    Orders are pre-aggregated by day, so a category's series has one entry per day.
    """
    history_days = (last - first).days + 1
    require_positive("the history's length", history_days)
    require_positive("horizon", horizon)

    # Day 0 is the last day of the history.
    with_day_offset = sales.withColumn("day", datediff("order_date", lit(last)))
    daily_totals = summarize(
        with_day_offset.filter(col("day").between(1 - history_days, horizon)),
        ["category", "day"],
        F.sum("quantity").alias("units"),
        count("*").alias("orders"),
    )
    entry = struct("day", "units", "orders")
    is_past = col("day") <= 0
    series = daily_totals.groupBy("category").agg(
        collect_list(when(is_past, entry)).alias("past"),
        collect_list(when(~is_past, entry)).alias("future"),
    )

    days_ahead = col("ahead")
    level_days = min(_LEVEL_DAYS, history_days)
    level = _total(_filter_day_range("past", 1 - level_days, 0), "units") / level_days
    factors = _weekday_factor(days_ahead, history_days) * _season_factor(
        days_ahead, history_days
    )
    forecast = greatest(level, lit(0.0)) * factors
    return (
        series.filter(size("past") > 0)
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
        .select(
            "category",
            date_add(lit(last), days_ahead).alias("forecast_date"),
            _total(_filter_day_range("future", days_ahead, days_ahead), "units").alias(
                "actual_units"
            ),
            forecast.alias("forecast_units"),
        )
    )


def _weekday_factor(days_ahead: Column, history_days: int) -> Column:
    whole_weeks = _filter_day_range("past", 1 - history_days // 7 * 7, 0)
    same_weekday = F.filter(
        whole_weeks, lambda entry: (days_ahead - entry["day"]) % 7 == 0
    )
    return _shrunk_ratio(7 * _total(same_weekday, "units"), whole_weeks)


def _season_factor(days_ahead: Column, history_days: int) -> Column:
    if history_days < _YEAR_DAYS + _LEVEL_DAYS:
        return lit(1.0)
    end_day = least(days_ahead - _YEAR_DAYS + _LEVEL_DAYS // 2, lit(0))
    prior_year_target = _filter_day_range("past", end_day + 1 - _LEVEL_DAYS, end_day)
    prior_year_baseline = _filter_day_range(
        "past", 1 - _YEAR_DAYS - _LEVEL_DAYS, -_YEAR_DAYS
    )
    return _shrunk_ratio(_total(prior_year_target, "units"), prior_year_baseline)


def _shrunk_ratio(units: Column, baseline: Column) -> Column:
    """Return ``units`` over the baseline's units, shrunk toward 1 if it has few orders."""
    baseline_units = _total(baseline, "units")
    order_count = _total(baseline, "orders")
    ratio = when(
        baseline_units > 0, greatest(units, lit(0)) / baseline_units
    ).otherwise(1.0)
    return 1 + (ratio - 1) * order_count / (order_count + _SHRINKAGE_PRIOR_ORDERS)


def _filter_day_range(
    series_col: str, start_day: Column | int, end_day: Column | int
) -> Column:
    return F.filter(series_col, lambda entry: entry["day"].between(start_day, end_day))


def _total(entries: Column, field: str) -> Column:
    return aggregate(
        entries, lit(0).cast("long"), lambda acc, entry: acc + entry[field]
    )


def run_forecast_category_units(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 1, 1),
    last: date = date(2024, 6, 2),
    horizon: int = 28,
) -> DataFrame:
    """Forecast units per category across both companies, four weeks ahead by default."""
    return forecast_units(get_silver_rows(spark, data_dir), first, last, horizon)
