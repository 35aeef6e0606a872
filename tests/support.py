"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from salesweave.feeds import COMPANY_A, COMPANY_B, COMPANY_C, Feed
from salesweave.schema import SILVER_COLUMNS, SILVER_SCHEMA
from salesweave.sources.tables import create_small_dataframe
from salesweave.sql import build_query

DEFAULT_LANDED_AT = datetime(2023, 6, 1, 12)

_TIMESTAMP_TYPE = pa.timestamp("us")
_FILES_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "landed_at": _TIMESTAMP_TYPE,
        "content": pa.string(),
    }
)


def _sales_schema(feed: Feed) -> pa.Schema:
    return pa.schema(
        {
            "row_no": pa.int64(),
            **dict.fromkeys(feed.raw_columns, pa.string()),
            "landed_at": _TIMESTAMP_TYPE,
        }
    )


RAW_SCHEMAS = {
    "company_a_sales": _sales_schema(COMPANY_A),
    "company_b_sales": _sales_schema(COMPANY_B),
    "company_c_sales": _sales_schema(COMPANY_C),
    "company_a_files": _FILES_SCHEMA,
    "company_b_files": _FILES_SCHEMA,
    "product_catalog": pa.schema(
        {
            "listing_id": pa.int64(),
            **dict.fromkeys(
                ("source_company", "product_name", "category_label", "barcode"),
                pa.string(),
            ),
            "replaced_by": pa.int64(),
        }
    ),
    "label_maps": pa.schema(
        {
            "entry_id": pa.int64(),
            **dict.fromkeys(
                ("source_company", "field_name", "source_label", "unified_label"),
                pa.string(),
            ),
        }
    ),
    "fx_rates": pa.schema(
        {
            "rate_date": pa.date32(),
            "currency": pa.string(),
            "inr_per_unit": pa.decimal128(12, 4),
            "published_at": _TIMESTAMP_TYPE,
        }
    ),
}


def write_tables(
    output_dir: Path, base_dir: Path | None = None, **rows: list[tuple]
) -> str:
    """Write every raw table as Parquet, appending ``rows`` to those from ``base_dir`` if given."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        records = (
            pq.read_table(base_dir / f"{name}.parquet").to_pylist() if base_dir else []
        )
        records += [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def raw_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def company_a_row(
    row_no,
    order_id,
    day="2023-05-05",
    name="Tea",
    quantity="1",
    price="10.00",
    landed=DEFAULT_LANDED_AT,
):
    return (
        row_no,
        order_id,
        day,
        name,
        "Beverages",
        quantity,
        price,
        "North Zone",
        "Cash",
        landed,
    )


def company_b_row(
    row_no,
    order_id,
    day="05-04-2023",
    name="Oil",
    quantity="1",
    price="1.00",
    landed=DEFAULT_LANDED_AT,
):
    return (
        row_no,
        order_id,
        day,
        name,
        "Cooking Oils",
        quantity,
        price,
        "South",
        "UPI",
        landed,
    )


def silver(spark: SparkSession, orders: list[dict]) -> DataFrame:
    """Build a silver DataFrame from partial orders, using defaults for omitted columns."""
    defaults = {
        "order_date": date(2023, 5, 5),
        "product_name": "Tea",
        "category": "Beverages",
        "quantity": 1,
        "unit_price_inr": 10,
        "region": "North Zone",
        "payment_mode": "Cash",
        "source_company": "Company A",
    }
    rows = []
    for index, overrides in enumerate(orders):
        order = {"order_id": f"A-{index}", **defaults, **overrides}
        price = order["unit_price_inr"]
        order["unit_price_inr"] = price = (
            None if price is None else round(Decimal(price), 2)
        )
        order["line_total_inr"] = None if price is None else price * order["quantity"]
        rows.append(tuple(order[name] for name in SILVER_COLUMNS))
    return create_small_dataframe(spark, rows, SILVER_SCHEMA)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the raw tables and return its column names and rows."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result = connection.execute(query)
    return [column[0] for column in result.description], result.fetchall()


def fetch_sql_records(data_dir: str, name: str) -> list[dict]:
    columns, rows = run_sql(data_dir, build_query(name))
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> None:
    columns, rows = run_sql(data_dir, build_query(name))
    assert df.columns == columns
    assert_same_rows(collect_rows(df), rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order. Only floats are compared with a tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def plans_run(spark: SparkSession):
    """Yield a list that captures the physical plan of every DataFrame written in the block."""
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def capture_plan(df: DataFrame):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return get_writer(df)

    with patch.object(df_class, "write", property(capture_plan)):
        yield plans


@contextmanager
def rows_read(spark: SparkSession):
    """Yield a list populated on exit with the nonzero input row counts of the block's stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    counts = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield counts
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            if (
                count := jvm_context.statusStore()
                .lastStageAttempt(stage_id)
                .inputRecords()
            ):
                counts.append(count)
