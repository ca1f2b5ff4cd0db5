"""Client accounts: current state, change history, and staff-assigned versus computed grades."""

import logging
import uuid
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from gradewell.functions.aggregates import distinct_concat, money_sum
from gradewell.functions.dates import month_of
from gradewell.operators.joins import join_lookup, feature_join
from gradewell.operators.picks import first_per_key
from gradewell.operators.quantiles import exact_quantiles, quantile_bin
from gradewell.operators.running import as_of_join, build_validity_periods
from gradewell.plans.entities import (
    read_current_accounts,
    read_distinct_sales_lines,
    read_staff_grades,
)
from gradewell.plans.features import hospital_feature_master
from gradewell.plans.rfm import BINS, METRICS, read_graded_clients, segment_label
from gradewell.sources.files import save_table
from gradewell.sources.saved_table import SavedTable
from gradewell.sources.tables import read_table
from gradewell.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

# Staff grades from best to worst, each mapped to the midpoint of its band on the RFM scale of 3 to 15.
# ON_HOLD is the label that staff assign to accounts on hold.
GRADE_POINTS = {"A": 14.0, "B": 10.5, "C": 6.5, "D": 3.5}
GRADES = tuple(GRADE_POINTS)
ON_HOLD = "보류"
CAPACITY_MEASURES = ("total_doctors", "total_equip_count", "vip_beds")
DIALYSIS_BONUS = 2
_RECORD_FIELDS = (
    "record_id",
    "client_name",
    "address",
    "ykiho",
    "staff_grade",
    "updated_at",
)


def _merge_master_records(records: DataFrame) -> DataFrame:
    """Merge log records and existing master rows per client. All rows need ``created_at`` and ``versions``."""
    merged = records.groupBy("client_id").agg(
        max_by(struct(*_RECORD_FIELDS), struct("updated_at", "record_id")).alias(
            "newest"
        ),
        expr("min(created_at) AS created_at"),
        expr("sum(versions) AS versions"),
    )
    return merged.select("client_id", "newest.*", "created_at", "versions")


def _read_applied_record_ids(master: SavedTable) -> DataFrame:
    """Update the ledger and return every ``record_id`` already applied to the master table.

    Each write to the master records the path of the IDs it added. They are appended to the ledger only
    afterwards, so the ledger never contains IDs from an incomplete write.
    """
    ledger = SavedTable(master.spark, f"{master.path}/ledger")
    latest_ids_path = master.progress["added_ids"]
    if ledger.progress.get("added_ids") != latest_ids_path:
        ledger.append(
            master.spark.read.schema("record_id long").parquet(
                f"{master.path}/{latest_ids_path}"
            ),
            added_ids=latest_ids_path,
        )
    return ledger.read()


def apply_account_batch(batch: DataFrame, master: SavedTable) -> None:
    """Upsert a batch of account log records into the master table, updating only the affected accounts.

    Idempotent: already applied records are skipped, so batches may repeat, overlap, leave gaps or arrive out of order.
    """
    if master.exists:
        min_id, max_id = batch.agg(F.min("record_id"), F.max("record_id")).first()
        applied_ids = _read_applied_record_ids(master).filter(
            col("record_id").between(min_id, max_id)
        )
        batch = batch.join(applied_ids, "record_id", "left_anti")
    new_records = materialize(batch)
    if master.exists and not new_records.rows:
        log.info("a batch of account records held nothing new")
        return
    added_ids_path = f"added_ids/{uuid.uuid4().hex}"
    new_records.frame.select("record_id").write.parquet(
        f"{master.path}/{added_ids_path}"
    )
    updates = new_records.narrowed(
        _merge_master_records(
            new_records.frame.selectExpr(
                "*", "updated_at AS created_at", "1L AS versions"
            )
        )
    )
    master.upsert(
        _merge_master_records(master.with_saved_rows(updates)), added_ids=added_ids_path
    )


def client_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the account log into ``client_master`` in batches, in arrival order.

    A late-arriving record with an older timestamp counts as a version but does not overwrite current values.
    """
    records = read_table(spark, data_dir, "client_accounts")
    master = SavedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/client_master",
        ["client_id"],
    )
    min_id, max_id = (
        bound or 0
        for bound in records.agg(F.min("record_id"), F.max("record_id")).first()
    )
    boundaries = (
        min_id + (max_id + 1 - min_id) * k // batches for k in range(batches + 1)
    )
    for start, stop in pairwise(boundaries):
        apply_account_batch(
            records.filter(col("record_id").between(start, stop - 1)), master
        )
    return master.read()


def client_grade_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the SCD Type 2 history of each account's staff grade and linked hospital."""
    records = read_table(spark, data_dir, "client_accounts")
    versions = first_per_key(records, ["client_id", "updated_at"], [desc("record_id")])
    history = build_validity_periods(
        versions, "client_id", "updated_at", ["staff_grade", "ykiho"]
    )
    history = history.withColumn("is_current", col("valid_to").isNull())
    return save_table(
        history, f"{resolve_output_folder(spark, output_dir)}/client_grade_history"
    )


def revenue_by_grade_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue by the buyer's staff grade at the time of each sale."""
    sales_lines = read_distinct_sales_lines(
        spark, data_dir, "ykiho", "sales_date", "amount"
    ).filter("sales_date IS NOT NULL")
    sales_totals = sales_lines.groupBy("ykiho", "sales_date").agg(
        expr("count(1) AS lines"), expr("sum(amount) AS amount")
    )
    records = read_table(spark, data_dir, "client_accounts")
    graded_sales = as_of_join(
        sales_totals,
        records,
        "ykiho",
        "sales_date",
        "updated_at",
        "record_id",
        "staff_grade",
    )
    return graded_sales.groupBy(
        month_of("sales_date").alias("sales_month"), "staff_grade"
    ).agg(
        expr("sum(lines) AS line_count"),
        expr("count(DISTINCT ykiho) AS buyers"),
        money_sum("amount").alias("revenue"),
    )


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join RFM scores, staff grade, public hospital features and installed equipment into one row per client."""
    profile = read_graded_clients(spark, data_dir).select(
        "ykiho", *METRICS, "rfm_score", "segment"
    )
    features = hospital_feature_master(spark, data_dir).select(
        "ykiho",
        "hospital_name",
        "class_name",
        "area",
        "has_dialysis_machine",
        *CAPACITY_MEASURES,
    )
    equipment_by_hospital = read_table(
        spark, data_dir, "client_equipment", "ykiho", "category"
    ).groupBy("ykiho")
    equipment_summary = equipment_by_hospital.agg(
        expr("count(1) AS installed_units"),
        distinct_concat("category").alias("installed_categories"),
    )
    profile = feature_join(
        profile,
        [read_staff_grades(spark, data_dir), features, equipment_summary],
        "ykiho",
    )
    return profile.fillna(0, ["installed_units"])


def _read_scored_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = read_current_accounts(spark, data_dir).select(
        "client_id", "ykiho", "staff_grade"
    )
    scores = read_graded_clients(spark, data_dir).select("ykiho", "rfm_score")
    return join_lookup(accounts, scores, ["ykiho"]).select(
        *accounts.columns, "rfm_score"
    )


def client_grade_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's staff grade with its computed grade and recommend raising, keeping or lowering it."""
    accounts = _read_scored_accounts(spark, data_dir).withColumn(
        "computed_grade", segment_label(col("rfm_score"), GRADES)
    )
    staff_grade = when(col("staff_grade").isin(*GRADES), col("staff_grade"))
    computed_grade = col("computed_grade")
    verdict = (
        when(computed_grade < staff_grade, "raise")
        .when(computed_grade > staff_grade, "lower")
        .when(computed_grade == staff_grade, "keep")
    )
    return accounts.withColumn("verdict", verdict.otherwise("unrated"))


def capacity_points(features: DataFrame) -> DataFrame:
    """Score each hospital's purchasing capacity on the RFM scale from its size quintiles plus a dialysis bonus."""
    hospitals = materialize(
        features.select("ykiho", "has_dialysis_machine", *CAPACITY_MEASURES)
    )
    values = hospitals.frame.unpivot([], list(CAPACITY_MEASURES), "measure", "value")
    edges = exact_quantiles(
        values, ["measure"], "value", BINS, largest_group=hospitals.rows
    ).collect()
    bins = (
        quantile_bin(col(row["measure"]), list(map(lit, row["floors"][1:-1])))
        for row in edges
    )
    binned = hospitals.frame.withColumn(
        "bins", array_compact(array(*bins).cast("array<int>"))
    )
    mean_bin = "try_divide(aggregate(bins, 0, (total, bin) -> total + bin), size(bins))"
    points = f"3 * {mean_bin} + if(has_dialysis_machine = 'Y', {DIALYSIS_BONUS}, 0)"
    return binned.filter("size(bins) > 0").selectExpr(
        "ykiho", f"least({points}, {3 * BINS}) AS capacity_points"
    )


def blended_client_grade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staff_weight: float = 0.4,
    sales_weight: float = 0.4,
    capacity_weight: float = 0.2,
) -> DataFrame:
    """Regrade every account from its staff grade, sales and hospital capacity.

    The blended score is the weighted average of the non-null components, each on the RFM scale. The
    result is clamped to within one level of the staff grade, and accounts on hold remain on hold.
    Saves ``blended_client_grades``.
    """
    weights = {
        "staff_points": staff_weight,
        "rfm_score": sales_weight,
        "capacity_points": capacity_weight,
    }
    if min(weights.values()) < 0 or not any(weights.values()):
        raise ValueError(
            f"weights must not be negative or all zero, got {list(weights.values())}"
        )
    accounts = join_lookup(
        _read_scored_accounts(spark, data_dir),
        capacity_points(hospital_feature_master(spark, data_dir)),
        ["ykiho"],
    )
    staff_grade = col("staff_grade")
    staff_points = coalesce(
        *(when(staff_grade == grade, points) for grade, points in GRADE_POINTS.items())
    )
    weighted_sum = sum(
        coalesce(col(name) * weight, lit(0.0)) for name, weight in weights.items()
    )
    total_weight = sum(
        col(name).isNotNull().cast("int") * weight for name, weight in weights.items()
    )
    blended = accounts.withColumn("staff_points", staff_points).withColumn(
        "blended_points", F.round(try_divide(weighted_sum, total_weight), 6)
    )

    proposed_grade = segment_label(F.round("blended_points"), GRADES)
    final_grade = when(staff_grade == ON_HOLD, ON_HOLD)
    for index, grade in enumerate(GRADES):
        best, *_, worst = GRADES[max(index - 1, 0) : index + 2]
        final_grade = final_grade.when(
            staff_grade == grade,
            least(
                greatest(coalesce(proposed_grade, staff_grade), lit(best)), lit(worst)
            ),
        )
    final_grade = final_grade.otherwise(proposed_grade)
    result = blended.select(
        "client_id",
        "ykiho",
        "staff_grade",
        *weights,
        "blended_points",
        final_grade.alias("blended_grade"),
    )
    return save_table(
        result, f"{resolve_output_folder(spark, output_dir)}/blended_client_grades"
    )
