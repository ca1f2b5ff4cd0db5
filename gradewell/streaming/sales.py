"""Streaming sales aggregations by client, product and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from gradewell.functions.aggregates import exact_mean, money_sum
from gradewell.functions.dates import days_since, moment
from gradewell.operators.joins import join_lookup
from gradewell.plans.entities import read_hospitals
from gradewell.plans.marts import aggregate_product_equipment
from gradewell.plans.rfm import ANALYSIS_DATE, client_totals
from gradewell.sources.saved_table import SavedTable
from gradewell.sources.tables import read_table
from gradewell.streaming.runner import (
    CATCH_UP,
    Trigger,
    caught_up,
    each_once,
    is_applied,
    keep_current,
    read_stream,
    start,
)
from gradewell.workspace import materialize, resolve_output_folder

LATE_AFTER_HOURS = 168
_DAY_AND_CLASS = ("sales_day", "class_name")


def start_client_metrics_stream(
    sales: DataFrame,
    table: SavedTable,
    as_of: str = ANALYSIS_DATE,
    trigger: Trigger = CATCH_UP,
) -> StreamingQuery:
    """Start the client RFM stream, reusing the batch job's aggregation to keep the two consistent."""
    recency = days_since(col("last_sale"), moment(as_of)).alias("recency")
    return keep_current(
        client_totals(sales).select(
            "ykiho", "last_sale", recency, "frequency", "monetary"
        ),
        table,
        trigger,
    )


def stream_rfm_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str = ANALYSIS_DATE,
) -> DataFrame:
    """Incrementally update each client's recency, frequency and monetary value in ``client_metrics``."""
    table = SavedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/client_metrics", ["ykiho"]
    )
    sales = read_stream(
        spark,
        data_dir,
        "sales_transactions",
        table.path,
        "ykiho",
        "sales_date",
        "order_id",
        "amount",
    )
    return caught_up(start_client_metrics_stream(sales, table, as_of), table)


def start_product_sales_stream(
    sales: DataFrame,
    equipment_mapping: DataFrame,
    table: SavedTable,
    trigger: Trigger = CATCH_UP,
) -> StreamingQuery:
    """Start a stream that keeps a sum and count per product in state and joins equipment lists to updated rows only."""
    equipment = materialize(aggregate_product_equipment(equipment_mapping))
    prices = sales.groupBy("sku", "product_name").agg(
        expr("count(purchase_price) AS priced_lines"),
        exact_mean("purchase_price").alias("avg_purchase_price"),
    )
    return keep_current(
        prices, table, trigger, lambda updates: join_lookup(updates, equipment, ["sku"])
    )


def stream_sales_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``sales_mart`` as transactions arrive."""
    table = SavedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/sales_mart",
        ["sku", "product_name"],
    )
    sales = read_stream(
        spark,
        data_dir,
        "sales_transactions",
        table.path,
        "sku",
        "product_name",
        "purchase_price",
    )
    return caught_up(
        start_product_sales_stream(
            sales, read_table(spark, data_dir, "sku_equipment_matching"), table
        ),
        table,
    )


def start_daily_sales_stream(
    sales: DataFrame,
    hospitals: DataFrame,
    table: SavedTable,
    trigger: Trigger = CATCH_UP,
) -> StreamingQuery:
    """Start a stream that statefully deduplicates sales lines and adds each micro-batch to the saved daily totals."""
    hospital_classes = materialize(hospitals.select("ykiho", "class_name"))

    def upsert_daily_totals(batch_df: DataFrame, batch_id: int) -> None:
        client_subtotals = batch_df.groupBy(
            "ykiho", col("sales_date").cast("date").alias("sales_day")
        ).agg(
            expr("count(1) AS line_count"),
            money_sum("amount").alias("revenue"),
            expr(
                f"count_if(booked_at - sales_date > INTERVAL {LATE_AFTER_HOURS} HOURS) AS late_lines"
            ),
        )
        # Materialize even a replayed batch, because evaluating it is what commits the streaming state.
        daily_totals = materialize(
            _aggregate_daily_totals(
                join_lookup(client_subtotals, hospital_classes, ["ykiho"])
            )
        )
        if not is_applied(table, batch_id):
            table.upsert(
                _aggregate_daily_totals(table.with_saved_rows(daily_totals)),
                batch_id=batch_id,
            )

    return start(
        each_once(sales, "line_id"),
        "append",
        f"{table.path}/checkpoint",
        upsert_daily_totals,
        trigger,
    )


def _aggregate_daily_totals(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy(*_DAY_AND_CLASS).agg(
        expr("sum(line_count) AS line_count"),
        money_sum("revenue").alias("revenue"),
        expr("sum(late_lines) AS late_lines"),
    )


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update totals per day and hospital class in ``daily_sales``.

    Duplicate lines are counted once, and late-arriving bookings update the totals for their original sale date.
    """
    table = SavedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_sales", _DAY_AND_CLASS
    )
    columns = ("line_id", "ykiho", "sales_date", "amount", "booked_at")
    sales = read_stream(spark, data_dir, "sales_transactions", table.path, *columns)
    return caught_up(
        start_daily_sales_stream(sales, read_hospitals(spark, data_dir), table), table
    )
