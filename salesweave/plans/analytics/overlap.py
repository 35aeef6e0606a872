"""Market overlap between the two companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from salesweave.feeds import MERGED_FEEDS, Feed
from salesweave.functions.measures import when_company, sum_money
from salesweave.functions.numbers import percentage
from salesweave.operators.aggregates import summarize
from salesweave.plans.silver.unify import get_silver_rows


def compare_by_category(
    sales_df: DataFrame, feeds: tuple[Feed, Feed] = MERGED_FEEDS
) -> DataFrame:
    """Compare orders and revenue by category and region, with the second feed's revenue share."""
    order_counts = [
        count(when_company(feed.company, "order_id")).alias(f"{feed.name}_orders")
        for feed in feeds
    ]
    revenue_sums = [
        sum_money(when_company(feed.company, "line_total_inr")).alias(
            f"{feed.name}_revenue_inr"
        )
        for feed in feeds
    ]
    first_revenue, second_revenue = (col(f"{feed.name}_revenue_inr") for feed in feeds)
    markets_df = summarize(
        sales_df, ["category", "region"], *order_counts, *revenue_sums
    )
    return markets_df.withColumn(
        f"{feeds[1].name}_share_pct",
        percentage(second_revenue, first_revenue + second_revenue),
    )


def run_company_category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the original and acquired companies by category and region."""
    return compare_by_category(get_silver_rows(spark, data_dir))
