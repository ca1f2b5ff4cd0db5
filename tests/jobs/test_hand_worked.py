"""Tests that run jobs on small synthetic inputs and check hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import spark_partition_id

from gradewell.plans import accounts, features, marts, rfm, targeting
from gradewell.sources.tables import read_table
from tests.support.checks import assert_rows, get_executed_plan
from tests.support.odd_tables import write_input_tables

DAY = datetime(2025, 6, 1)
DETAILS = dict(
    hospital_departments=[
        ("A", "가람", "02", "내과", 3, 2),
        ("A", "가람", "01", "가정의학과", 1, 1),
        ("A", "나래", "03", "비뇨의학과", 4, 4),
        ("B", "다솔", "04", "내과 ", 2, 2),
        ("C", "라온", "02", "내과", None, None),
        (None, "마루", "02", "내과", 5, 5),
    ],
    hospital_equipment=[
        ("A", "E2", "혈액 인공신장기", 2),
        ("A", "E1", "CT", 1),
        ("A", "E1", "CT", 1),
        ("B", "E3", "인공신장", None),
    ],
    hospital_nursing=[("A", "W1", "일반", "3")],
    hospital_facilities=[
        ("A", 1, 2),
        ("A", 3, 4),
        ("B", 0, None),
        ("B", 0, None),
        (None, 9, 9),
    ],
)
CATALOGUE = dict(
    equipment_list=[
        (sku, "Q", model, "kit")
        for sku in "UHN"
        for model in ("Legacy_Model_A", "M2", None)
    ]
    + [("X", "Q", "M2", "kit")],
    sku_equipment_matching=[
        ("U", "Q", "q", "Urinalysis"),
        ("U", "R", "r", "Urinalysis"),
        ("H", "Q", "q", "Hematology"),
        ("N", "Q", "q", None),
    ],
)


def make_sale(
    ykiho, sales_date, amount=1, order_id=1, sku="P", name="swab", price=None
):
    return (
        1,
        order_id,
        ykiho,
        sales_date,
        sku,
        name,
        1,
        Decimal(amount),
        price and Decimal(price),
        DAY,
    )


def test_skewed_join_output_is_spread_across_partitions_without_extra_shuffle(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    folder = write_input_tables(
        tmp_path,
        hospital_departments=[
            *(("hot", f"n{n}", "01", "내과", n, 1) for n in range(300)),
            ("cold", "c", "01", "내과", 1, 1),
        ],
        hospital_facilities=[("hot", n, n) for n in range(5)],
    )
    mart = marts.build_hospital_features(
        *(read_table(session, folder, name) for name in (*DETAILS, "client_accounts"))
    )
    partition_sizes = [
        row["count"] for row in mart.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 300 * 300 * 5 + 1
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
    assert (
        "Exchange"
        not in get_executed_plan(mart.filter("ykiho = 'cold'")).split("SortMergeJoin")[
            0
        ]
    )


def test_feature_master_has_one_row_per_hospital(spark, tmp_path):
    registry = [
        (2, "A", "later", None, None, "병원"),
        (1, "A", "가람", "중구", "서울 중구 1", "의원"),
        (3, "D", "새솔", None, "서울", None),
    ]
    assert_rows(
        features.hospital_feature_master(
            spark, write_input_tables(tmp_path, hospital_registry=registry, **DETAILS)
        ),
        [
            ("A", "가람", "의원", "서울 중구", "Y", 8, 3, 1, 2, 4, 3, 4),
            ("D", "새솔", *[None] * 10),
        ],
    )


def test_equipment_filter_truth_tables(spark, tmp_path):
    folder = write_input_tables(tmp_path, **CATALOGUE)
    both_models = "Legacy_Model_A, M2"
    assert_rows(
        marts.equipment_status_mart(spark, folder).drop(
            "equipment_sku", "product_name"
        ),
        [
            ("Urinalysis", "Legacy_Model_A", "U", both_models, "Urinalysis"),
            ("Urinalysis", "M2", "U", both_models, "Urinalysis"),
            ("Hematology", "Legacy_Model_A", "H", both_models, "Hematology"),
            ("Hematology", "M2", "H", both_models, "Hematology"),
            ("Hematology", None, "H", both_models, "Hematology"),
            (None, "Legacy_Model_A", "N", both_models, None),
            (None, "M2", "N", both_models, None),
        ],
    )
    assert_rows(
        marts.equipment_status_strict(spark, folder).select(
            "sku", "model_name", "model_list"
        ),
        [
            ("U", "M2", "M2"),
            ("U", None, "M2"),
            *(
                (sku, model, both_models)
                for sku in "HN"
                for model in ("Legacy_Model_A", "M2", None)
            ),
        ],
    )


def test_sales_mart_keeps_renamed_and_unmapped_products(spark, tmp_path):
    line_items = [
        ("U", "old", "1.00"),
        ("U", "old", "2.01"),
        ("U", "old", None),
        ("U", "new", None),
        ("N", "n", "7"),
        (None, "x", "3"),
    ]
    sales = [
        make_sale("A", DAY, sku=sku, name=name, price=price)
        for sku, name, price in line_items
    ]
    assert_rows(
        marts.product_sales_mart(
            spark, write_input_tables(tmp_path, sales_transactions=sales, **CATALOGUE)
        ),
        [
            ("U", "old", 1.505, "q, r", "Urinalysis"),
            ("U", "new", None, "q, r", "Urinalysis"),
            ("N", "n", 7.0, "q", None),
            (None, "x", 3.0, None, None),
        ],
    )


def test_five_clients_fall_into_five_quintiles(spark, tmp_path):
    sales = [
        make_sale(f"H{n}", datetime(2025, 6, 24 + n, 12), 10 * n)
        for n in range(1, 6)
        for _ in range(n)
    ]
    sales += [make_sale(None, DAY, 999), make_sale("H1", DAY, -5, order_id=None)]
    assert_rows(
        rfm.rfm_segments(spark, write_input_tables(tmp_path, sales_transactions=sales)),
        [
            ("H1", 4, 1, 5, 1, 1, 1, 3, "Risk (이탈위험)"),
            ("H2", 3, 2, 40, 2, 2, 2, 6, "Potential (잠재)"),
            ("H3", 2, 3, 90, 3, 3, 3, 9, "Loyal (우수)"),
            ("H4", 1, 4, 160, 4, 4, 4, 12, "Loyal (우수)"),
            ("H5", 0, 5, 250, 5, 5, 5, 15, "VIP (최우수)"),
        ],
    )


def test_cohort_retention_includes_months_without_buyers(spark, tmp_path):
    purchases = [("A", 1, 10), ("B", 1, 20), ("B", 1, 1), ("A", 4, 5), ("C", 3, 7)]
    sales = [
        make_sale(ykiho, datetime(2025, month, 28), amount)
        for ykiho, month, amount in purchases
    ]
    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    assert_rows(
        targeting.client_cohort_retention(
            spark, write_input_tables(tmp_path, sales_transactions=sales)
        ),
        [
            *[
                (january, 0, 2, 31, 1),
                (january, 1, 0, 0, 0),
                (january, 2, 0, 0, 0),
                (january, 3, 1, 5, 0.5),
            ],
            *[(march, 0, 1, 7, 1), (march, 1, 0, 0, 0)],
        ],
    )


def test_late_arriving_record_updates_history_without_overwriting_latest(
    spark, tmp_path
):
    jan, feb, mar = (datetime(2025, month, 1) for month in (1, 2, 3))
    records = [
        (1, 7, "old", "x", "H", "B", jan),
        (2, 7, "new", None, "H", "A", mar),
        (3, 7, "late", "y", "H", "A", feb),
    ]
    folder = write_input_tables(tmp_path, client_accounts=records)
    assert_rows(
        accounts.client_master_upsert(spark, folder),
        [(7, 2, "new", None, "H", "A", mar, jan, 3)],
    )
    assert_rows(
        accounts.client_grade_history(spark, folder),
        [(7, jan, feb, "B", "H", False), (7, feb, None, "A", "H", True)],
    )
