"""Export silver as a star schema with product and date dimensions for BI tools."""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    dayname,
    lit,
    month,
    quarter,
    xxhash64,
    year,
)

from salesweave.errors import IntegrityError
from salesweave.functions.dates import month_key
from salesweave.operators.aggregates import union_all
from salesweave.operators.concurrency import run_concurrently
from salesweave.operators.joins import lookup_join
from salesweave.plans.silver.stored import read_silver
from salesweave.plans.silver.unify import build_silver_lake
from salesweave.schema import PRODUCT_RANKING_KEYS, SILVER_COLUMNS
from salesweave.sources.lake import Lake


class StarSchema(NamedTuple):
    """The stored fact table and its dimensions."""

    facts: DataFrame
    products: DataFrame
    dates: DataFrame


def write_star_schema(sales: DataFrame, lake: Lake) -> StarSchema:
    """Overwrite the fact table and both dimensions, and validate referential integrity.

    Both surrogate keys are derived from the row itself, so the facts are written without a join or
    a shuffle, and product keys are stable across runs.
    """
    products, seed = _write_product_dimension(sales, lake)
    facts = sales.select(_product_key(seed), _date_key(), "*").drop(
        "order_date", *PRODUCT_RANKING_KEYS
    )
    dates = (
        sales.select("order_date")
        .distinct()
        .select(
            _date_key(),
            "order_date",
            year("order_date").alias("year"),
            quarter("order_date").alias("quarter"),
            month_key("order_date").alias("month"),
            dayname("order_date").alias("weekday"),
        )
    )
    outputs = {"star/fact_sales": facts, "star/dim_date": dates}
    stored = run_concurrently(
        lake.spark, lambda name: lake.write(name, outputs[name]), outputs
    )
    star = StarSchema(stored["star/fact_sales"], products, stored["star/dim_date"])
    validate_star_schema(star)
    return star


def validate_star_schema(star: StarSchema) -> None:
    """Raise ``IntegrityError`` unless every foreign key matches exactly one dimension row."""
    key_dfs = [
        df.select(
            lit(key).alias("key"),
            col(key).alias("value"),
            lit(is_fact).alias("is_fact"),
        )
        for key, dimension in (("product_key", star.products), ("date_key", star.dates))
        for df, is_fact in ((star.facts, True), (dimension, False))
    ]
    counts = (
        union_all(key_dfs)
        .groupBy("key", "value")
        .agg(bool_or("is_fact").alias("used"), count_if(~col("is_fact")).alias("rows"))
    )
    violation = counts.filter(col("used") & (col("rows") != 1)).first()
    if violation:
        raise IntegrityError(
            f"{violation.key} {violation.value} has {violation.rows} dimension rows"
        )


def join_star_schema(star: StarSchema) -> DataFrame:
    """Join facts to dimensions to reconstruct the silver rows, keeping both surrogate keys."""
    with_products = lookup_join(star.facts, star.products, ["product_key"], "inner")
    # The date dimension has at most one row per calendar day, so it is safe to broadcast.
    with_dates = with_products.join(broadcast(star.dates), "date_key")
    return with_dates.select(*SILVER_COLUMNS, "product_key", "date_key")


def _write_product_dimension(sales: DataFrame, lake: Lake) -> tuple[DataFrame, int]:
    """Write the product dimension with the first collision-free hash seed, and return both."""
    products = sales.select(*PRODUCT_RANKING_KEYS).distinct()
    for seed in count():
        stored = lake.write(
            "star/dim_product", products.select(_product_key(seed), "*")
        )
        if stored.groupBy("product_key").count().filter(col("count") > 1).isEmpty():
            return stored, seed


def _product_key(seed: int) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each column.
    parts = [
        part
        for name in PRODUCT_RANKING_KEYS
        for part in (col(name).isNull(), col(name))
    ]
    return xxhash64(lit(seed), *parts).alias("product_key")


def _date_key() -> Column:
    day = col("order_date")
    yyyymmdd = year(day) * 10_000 + month(day) * 100 + F.day(day)
    return coalesce(yyyymmdd, lit(0)).alias("date_key")


def run_star_schema_export(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the star schema for both companies' sales, and return the denormalized rows."""
    lake = build_silver_lake(spark, data_dir, lake_dir)
    return join_star_schema(write_star_schema(read_silver(lake), lake))
