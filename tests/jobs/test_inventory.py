import csv
import re
from collections import Counter
from datetime import date, datetime

from gradewell.plans import inventory
from tests.support import brute_force as plain
from tests.support.checks import to_csv_rows, assert_rows, read_saved_csv
from tests.support.odd_tables import write_input_tables


def lots(tables):
    return [
        (row, plain.attributes(row.attributes)) for row in tables["inventory_export"]
    ]


def parse_expiry_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def test_inventory_clean(spark, tables, tmp_path):
    parsed_lots = lots(tables)
    expected = [
        (
            *row[:3],
            *map(attrs.get, ("Manufacturer", "Expiry", "Storage")),
            ", ".join(sorted(attrs)),
        )
        for row, attrs in parsed_lots
    ]
    assert_rows(
        inventory.inventory_clean(spark, tables.folder, str(tmp_path)), expected
    )

    attr_names = sorted({name for _, attrs in parsed_lots for name in attrs})
    header, rows = read_saved_csv(tmp_path / "inventory_cleaned.csv")
    assert len({name.lower() for name in header}) == 3 + len(attr_names)
    assert all(column.startswith(name) for column, name in zip(header[3:], attr_names))
    assert_rows(
        rows,
        to_csv_rows(
            (*row[:3], *map(attrs.get, attr_names)) for row, attrs in parsed_lots
        ),
    )


def test_csv_export_headers_are_normalized_and_unique(spark, tmp_path):
    attrs_json = (
        '[{"name": "*Price", "value": 5},\n {"name": "Code", "value": "a \\"b\\", c"}]'
    )
    with open(tmp_path / "export.csv", "w", encoding="utf-8-sig", newline="") as export:
        csv.writer(export).writerows([[" *code* ", "attributes"], ["007", attrs_json]])
    inventory.inventory_clean(
        spark, "unused", str(tmp_path), export_csv=str(tmp_path / "export.csv")
    )
    assert read_saved_csv(tmp_path / "inventory_cleaned.csv") == (
        ["code", "Code_2", "Price"],
        [("007", 'a "b", c', "5")],
    )


def test_csv_export_casts_columns_and_preserves_numeric_precision(spark, tmp_path):
    attrs = {
        "Manufacturer": "1e400",
        "Expiry": "12345678901234567.89",
        "Storage": f'[2.5, {{"a": 1e-400}}, {"9" * 5000}]',
    }
    attrs_json = (
        "["
        + ", ".join(
            f'{{"name": "{name}", "value": {value}}}' for name, value in attrs.items()
        )
        + "]"
    )
    with open(tmp_path / "export.csv", "w", newline="") as export:
        csv.writer(export).writerows(
            [
                ["row_no", "product_name", "quantity", "attributes"],
                [1, "007", -3, attrs_json],
            ]
        )
    cleaned = inventory.inventory_clean(
        spark, "unused", export_csv=str(tmp_path / "export.csv")
    )
    assert cleaned.first()[:6] == (
        1,
        "007",
        -3,
        "1e400",
        "12345678901234567.89",
        f'[2.5,{{"a":1e-400}},{"9" * 5000}]',
    )


def test_rows_pass_through_without_attributes_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text("*name,Unit price* \nswab,010\n")
    inventory.inventory_clean(
        spark, "unused", str(tmp_path), export_csv=str(tmp_path / "export.csv")
    )
    assert read_saved_csv(tmp_path / "inventory_cleaned.csv") == (
        ["name", "Unit price"],
        [("swab", "010")],
    )


def test_parse_attributes_accepts_array_column(spark):
    export = spark.createDataFrame(
        [([("a", "1"), ("b*", None)],)],
        "attributes array<struct<name string, value string>>",
    )
    assert inventory.parse_attributes(export).first().attributes == {
        "a": "1",
        "b": None,
    }


def test_inventory_attribute_profile(spark, tables):
    expected = []
    for name, entries in plain.group_by_key(
        (entry for _, attrs in lots(tables) for entry in attrs.items()),
        lambda entry: entry[0],
    ).items():
        value_counts = Counter(plain.drop_nulls(value for _, value in entries))
        mode = min(
            value_counts, key=lambda value: (-value_counts[value], value), default=None
        )
        expected.append(
            (
                name,
                len(entries),
                value_counts.total(),
                len(value_counts),
                mode,
                value_counts[mode],
            )
        )
    assert_rows(inventory.inventory_attribute_profile(spark, tables.folder), expected)


def test_inventory_expiry_exposure(spark, tables):
    def get_group_key(lot):
        attrs = lot[1]
        days_left = (
            (expiry - date(2025, 6, 30)).days
            if (expiry := parse_expiry_date(attrs.get("Expiry")))
            else None
        )
        bucket = (
            "unknown"
            if days_left is None
            else (
                "expired"
                if days_left < 0
                else "within_90_days" if days_left <= 90 else "later"
            )
        )
        return attrs.get("Manufacturer"), attrs.get("Storage"), bucket

    expected = []
    for key, group in plain.group_by_key(
        (lot for lot in lots(tables) if (lot[0].quantity or 0) > 0), get_group_key
    ).items():
        min_expiry = min(
            plain.drop_nulls(
                parse_expiry_date(attrs.get("Expiry")) for _, attrs in group
            ),
            default=None,
        )
        products = set(plain.drop_nulls(row.product_name for row, _ in group))
        expected.append(
            (
                *key,
                len(group),
                sum(row.quantity for row, _ in group),
                len(products),
                min_expiry,
            )
        )
    assert_rows(inventory.inventory_expiry_exposure(spark, tables.folder), expected)


def test_inventory_device_check(spark, tables):
    def compare(inventory_value, lookup_value):
        trimmed = [(text or "").strip(" ") for text in (inventory_value, lookup_value)]
        return (
            inventory_value,
            lookup_value,
            trimmed[0] == trimmed[1] if all(trimmed) else None,
        )

    expected = []
    for row, attrs in lots(tables):
        if barcode := attrs.get("Barcode"):
            record = plain.lookup_device(tables, barcode)
            checks = compare(attrs.get("Manufacturer"), record.company) + compare(
                attrs.get("Storage"), record.storage
            )
            expected.append((row.row_no, barcode, record.result, *checks))
    assert_rows(inventory.inventory_device_check(spark, tables.folder), expected)


def test_stock_cover_matches_hand_calculated_values(spark, tmp_path):
    def make_sale(line_id, sales_date, sku, name, quantity):
        return line_id, 1, "H", sales_date, sku, name, quantity, None, None, sales_date

    def make_lot(row_no, name, quantity, expiry="unknown"):
        return row_no, name, quantity, f'[{{"name": "Expiry", "value": "{expiry}"}}]'

    window_start = datetime(2025, 4, 1)
    window_end = datetime(2025, 6, 30)
    folder = write_input_tables(
        tmp_path / "in",
        sales_transactions=[
            *[make_sale(1, window_start, "A", "swab", 12)] * 2,
            make_sale(2, window_start, "A", "tube", -3),
            make_sale(3, window_end, "A", "swab", 50),
            make_sale(4, window_start, "B", "tube", -1),
        ],
        inventory_export=[
            make_lot(1, "swab", 5, "2025-06-29"),
            make_lot(2, "swab", 2, "2025-06-30"),
            make_lot(3, "swab", -9),
            make_lot(4, "tube", 10),
            make_lot(5, "gauze", 20),
        ],
    )
    assert_rows(
        inventory.inventory_stock_cover(spark, folder, str(tmp_path)),
        [("A", 7, 2, 9, 20.0, 0), ("B", 0, 0, -1, None, 0), (None, 30, 30, 0, None, 0)],
    )
    _, unassigned_rows = read_saved_csv(tmp_path / "unassigned_lots.csv")
    assert_rows(
        unassigned_rows,
        [("4", "tube", "10", "several_skus"), ("5", "gauze", "20", "no_sku")],
    )
