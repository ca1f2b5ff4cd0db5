from datetime import datetime
from decimal import Decimal

import pytest

from gradewell.plans import accounts, products, rfm
from gradewell.plans.accounts_sql import BLENDED_CLIENT_GRADES
from tests.support import brute_force as plain
from tests.support.checks import assert_rows
from tests.support.odd_tables import write_input_tables


@pytest.fixture
def three_clients(tmp_path):
    """Input tables for three clients with frequencies 2, 2 and 1, which produce duplicate quintile edges."""
    sales = [
        ("A", 7, datetime(2025, 6, 29, 12), None),
        ("A", 7, None, None),
        ("B", 1, datetime(2025, 6, 30, 12), 5),
        ("B", 2, None, 5),
        ("C", 3, None, 1),
    ]
    rows = [
        (
            line_id,
            order_id,
            ykiho,
            sales_date,
            None,
            None,
            None,
            amount and Decimal(amount),
            None,
            datetime(2025, 7, 1),
        )
        for line_id, (ykiho, order_id, sales_date, amount) in enumerate(sales)
    ]
    return write_input_tables(tmp_path / "tables", sales_transactions=rows)


def test_strict_grading_rejects_duplicate_quintile_edges(
    spark, three_clients, tmp_path
):
    with pytest.raises(ValueError, match="frequency has repeated"):
        rfm.rfm_segments(spark, three_clients, str(tmp_path), strict=True)
    assert not (tmp_path / "client_rfm_result.csv").exists()


def test_blended_grade_is_within_one_level_of_staff_grade(spark, tables):
    result = accounts.blended_client_grade(spark, tables.folder)
    tables.assert_matches(result, BLENDED_CLIENT_GRADES)
    graded_rows = [
        row for row in result.collect() if row.staff_grade in accounts.GRADES
    ]
    assert all(
        abs(ord(row.staff_grade) - ord(row.blended_grade)) <= 1 for row in graded_rows
    )


def test_equipment_compatibility_families(spark, tables):
    rows = [
        row for row in tables["sku_equipment_matching"] if row.equipment_sku is not None
    ]
    edges = [
        (("model", row.equipment_sku), ("product", row.sku))
        for row in rows
        if row.sku is not None
    ]
    component_ids = plain.find_connected_components(
        {("model", row.equipment_sku) for row in rows}, edges
    )
    expected = []
    for (_, family), members in plain.group_by_key(
        component_ids, component_ids.get
    ).items():
        models = [name for kind, name in members if kind == "model"]
        expected += [
            (name, family, len(models), len(members) - len(models)) for name in models
        ]
    assert_rows(
        products.equipment_compatibility_families(spark, tables.folder), expected
    )
