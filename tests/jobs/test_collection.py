"""Compare jobs that process stored API responses with pure-Python references that use an independent XML parser."""

import re
from collections import Counter

from gradewell.plans import (
    collection_audit,
    devices,
    features,
    registry,
    warehouse_load,
)
from gradewell.sources.tables import read_table
from tests.support import brute_force as plain
from tests.support.checks import to_csv_rows, assert_rows, read_saved_csv

KINDS = ("dgsbjt_info", "equip_info", "nursing_info", "facility_info")
USABLE_OUTCOMES = ("ok", "empty")


def get_registered_hospital_ids(tables):
    return set(plain.drop_nulls(row.ykiho for row in tables["hospital_registry"]))


def test_registry_collect(spark, tables, tmp_path):
    expected = plain.collected_registry(tables)
    assert_rows(
        registry.registry_collect(spark, tables.folder, str(tmp_path)), expected
    )

    header, rows = read_saved_csv(tmp_path / "hospital_basic_info.csv")
    assert header == list(plain.Listed._fields)
    assert_rows(rows, to_csv_rows(expected))
    last_pages = dict.fromkeys(plain.get_request_keys(tables, "registry"), 0) | {
        row.request_key: row.page_no for row in expected
    }
    assert_rows(
        read_saved_csv(tmp_path / "listing_stops.csv")[1],
        [(key, str(page + 1)) for key, page in last_pages.items()],
    )


def test_registry_collect_applies_class_filter_and_page_limit(spark, tables):
    rows = plain.collected_registry(tables)
    expected = [
        row
        for row in rows
        if row.request_key.split("/")[0] in ("11", "31") and row.page_no <= 2
    ]
    assert_rows(
        registry.registry_collect(
            spark, tables.folder, classes=["11", "31"], max_pages=2
        ),
        expected,
    )


def test_tertiary_hospital_list(spark, tables):
    tertiary_rows = [
        row
        for row in plain.collected_registry(tables)
        if row.request_key.split("/")[0] == "01"
    ]
    counts = Counter(row.ykiho for row in tertiary_rows)
    expected = [
        (ykiho, *fields, counts[ykiho])
        for ykiho, fields in plain.first_hospital_rows(tertiary_rows).items()
    ]
    assert_rows(registry.tertiary_hospital_list(spark, tables.folder), expected)


def test_registry_paging_audit(spark, tables):
    latest = (
        row
        for row in plain.latest_responses(tables).values()
        if row.operation == "registry"
    )
    expected = []
    for key, pages in plain.group_by_key(latest, lambda row: row.request_key).items():
        outcomes = {page.page_no: plain.outcome(page) for page in pages}
        page_sizes = {
            page.page_no: len(plain.items(page.body))
            for page in pages
            if outcomes[page.page_no] == "ok"
        }
        last_page = next(
            (page - 1 for page in range(1, 11) if page not in page_sizes), 10
        )
        dropped_sizes = [size for page, size in page_sizes.items() if page > last_page]
        stop_reason = (
            "page_limit" if last_page == 10 else outcomes.get(last_page + 1, "missing")
        )
        expected.append(
            (
                key,
                last_page,
                sum(page_sizes[page + 1] for page in range(last_page)),
                stop_reason,
                len(dropped_sizes),
                sum(dropped_sizes),
            )
        )
    assert_rows(registry.registry_paging_audit(spark, tables.folder), expected)


def test_registry_snapshot_diff(spark, tables):
    old, new = map(
        plain.first_hospital_rows,
        (tables["hospital_registry"], plain.collected_registry(tables)),
    )
    expected = [
        (ykiho, "added", None, None, new[ykiho][0]) for ykiho in new.keys() - old
    ]
    expected += [
        (ykiho, "missing", None, old[ykiho][0], None) for ykiho in old.keys() - new
    ]
    for ykiho in old.keys() & new:
        if changed_fields := [
            name
            for name, before, after in zip(
                plain.Listed._fields[-4:], old[ykiho], new[ykiho]
            )
            if before != after
        ]:
            expected.append(
                (
                    ykiho,
                    "changed",
                    ", ".join(changed_fields),
                    old[ykiho][0],
                    new[ykiho][0],
                )
            )
    assert_rows(registry.registry_snapshot_diff(spark, tables.folder), expected)


def test_hospital_features_from_responses(spark, tables):
    expected = [(ykiho, *row) for ykiho, row in plain.fresh_features(tables).items()]
    assert_rows(
        features.hospital_features_from_responses(spark, tables.folder), expected
    )


def test_warehouse_tables_load(spark, tables, tmp_path):
    listed_rows = [row[3:] for row in plain.collected_registry(tables)]
    latest = plain.latest_responses(tables)
    listed_ids = {None, *(row[0] for row in listed_rows)}
    unlisted_rows = [
        row[1:]
        for row in sorted(tables["hospital_registry"])
        if row.ykiho not in listed_ids
    ]
    names_by_id = {
        ykiho: name if ykiho else None
        for ykiho, name, *_ in reversed(listed_rows + unlisted_rows)
    }
    expected = {
        "hospital_registry": [
            (row_no, *row)
            for row_no, row in enumerate(listed_rows + unlisted_rows, start=1)
        ]
    }
    retained_counts = {"hospital_registry": len(unlisted_rows)}
    for table, operation, text_tags, count_tags in (
        (
            "hospital_departments",
            "dgsbjt_info",
            ["name", "dgsbjtCd", "dgsbjtCdNm"],
            ["ddt", "mdeptSdrCnt"],
        ),
        ("hospital_equipment", "equip_info", ["eqpCd", "eqpNm"], ["eqpCnt"]),
        ("hospital_nursing", "nursing_info", ["gradeCd", "gradeNm", "grade"], []),
        ("hospital_facilities", "facility_info", [], ["prmBedCnt", "oprBedCnt"]),
    ):
        refreshed_ids = {
            ykiho
            for ykiho in names_by_id
            if (operation, ykiho, 1) in latest
            and plain.outcome(latest[operation, ykiho, 1]) in USABLE_OUTCOMES
        }
        retained_rows = [
            row
            for row in tables[table]
            if row.ykiho is not None and row.ykiho not in refreshed_ids
        ]
        retained_counts[table], expected[table] = len(retained_rows), retained_rows + [
            (
                ykiho,
                *map((record | {"name": names_by_id[ykiho]}).get, text_tags),
                *(plain.parse_count(record.get(tag)) for tag in count_tags),
            )
            for ykiho in refreshed_ids
            for record in plain.get_detail_records(tables, operation, ykiho)
        ]

    catalog = warehouse_load.warehouse_tables_load(spark, tables.folder, str(tmp_path))
    assert_rows(
        catalog.select("table_name", "row_count", "retained_rows"),
        [(name, len(table), retained_counts[name]) for name, table in expected.items()],
    )
    assert_rows(
        [row[1:] for row in read_saved_csv(tmp_path / "hospitals_not_listed.csv")[1]],
        to_csv_rows(unlisted_rows),
    )
    for name, table in expected.items():
        assert_rows(read_table(spark, str(tmp_path), name), table)


def test_response_outcomes(spark, tables):
    latest_ids = {row.response_id for row in plain.latest_responses(tables).values()}
    expected = [
        (
            row.response_id,
            row.operation,
            plain.outcome(row),
            len(plain.parse_records(row)),
            row.response_id in latest_ids,
        )
        for row in tables["api_responses"]
    ]
    assert_rows(collection_audit.response_outcomes(spark, tables.folder), expected)


def test_detail_retry_worklist(spark, tables, tmp_path):
    expected = []
    for ykiho in get_registered_hospital_ids(tables):
        for operation in KINDS:
            latest = plain.latest_responses(tables).get((operation, ykiho, 1))
            attempts, outcome = (
                (latest.attempt, plain.outcome(latest))
                if latest
                else (0, "not_requested")
            )
            if outcome not in USABLE_OUTCOMES:
                expected.append(
                    (
                        ykiho,
                        operation,
                        attempts,
                        outcome,
                        "request" if attempts < 3 else "give_up",
                    )
                )
    assert_rows(
        collection_audit.detail_retry_worklist(spark, tables.folder, str(tmp_path)),
        expected,
    )
    assert_rows(spark.read.parquet(str(tmp_path / "detail_retry_worklist")), expected)


def test_response_record_limits(spark, tables, tmp_path):
    limits = {"registry": 1000, "udi": 1} | dict.fromkeys(KINDS, 100)
    expected = []
    total_retained = 0
    for request, row in plain.latest_responses(tables).items():
        if row.operation in limits and (
            received_count := len(plain.parse_records(row))
        ):
            retained_count = min(received_count, limits[row.operation])
            reported_count = (
                None
                if row.operation == "registry"
                else plain.parse_total_count(row.body)
            )
            total_retained += retained_count
            if (
                missing_count := max(received_count, reported_count or 0)
                - retained_count
            ):
                expected.append(
                    (
                        *request,
                        received_count,
                        retained_count,
                        reported_count,
                        missing_count,
                    )
                )
    assert_rows(
        collection_audit.response_record_limits(spark, tables.folder, str(tmp_path)),
        expected,
    )
    assert spark.read.parquet(str(tmp_path / "kept_records")).count() == total_retained


def test_response_tag_profile(spark, tables):
    fields = [
        (row, *field)
        for row in tables["api_responses"]
        for record in plain.parse_records(row)
        for field in record.items()
    ]
    expected = []
    for key, occurrences in plain.group_by_key(
        fields, lambda field: (field[0].operation, field[1])
    ).items():
        timestamps = [row.fetched_at for row, _, _ in occurrences]
        expected.append(
            (
                *key,
                len(occurrences),
                len(plain.drop_nulls(text for *_, text in occurrences)),
                min(timestamps),
                max(timestamps),
            )
        )
    assert_rows(collection_audit.response_tag_profile(spark, tables.folder), expected)


def test_barcode_repair_candidates(spark, tables):
    def parse_barcode(barcode):
        return int(barcode) if re.fullmatch("[0-9]{8,14}", barcode.strip()) else None

    found_barcodes = [
        key
        for key in plain.get_request_keys(tables, "udi")
        if plain.lookup_device(tables, key).result == "found"
    ]
    barcodes_by_number = plain.group_by_key(found_barcodes, parse_barcode)
    expected = []
    for barcode, count in Counter(
        plain.drop_nulls(row.barcode for row in tables["client_equipment"])
    ).items():
        if (
            barcode not in found_barcodes
            and parse_barcode(barcode) is not None
            and (candidates := barcodes_by_number[parse_barcode(barcode)])
        ):
            record = plain.lookup_device(tables, candidates[0])
            expected.append(
                (
                    barcode,
                    count,
                    candidates[0],
                    record.company,
                    record.model,
                    len(candidates),
                )
            )
    assert_rows(devices.barcode_repair_candidates(spark, tables.folder), expected)


def test_device_barcode_enrich(spark, tables, tmp_path):
    barcodes = {row.barcode for row in tables["client_equipment"] if row.barcode}
    expected = [
        (barcode, *plain.lookup_device(tables, barcode)[:5]) for barcode in barcodes
    ]
    assert_rows(
        devices.device_barcode_enrich(spark, tables.folder, str(tmp_path)), expected
    )
    matched_rows = [
        (barcode, *fields) for barcode, result, *fields in expected if result == "found"
    ]
    assert (tmp_path / "udi_collection_result.csv").exists() == bool(matched_rows)
    if matched_rows:
        assert_rows(
            read_saved_csv(tmp_path / "udi_collection_result.csv")[1],
            to_csv_rows(matched_rows),
        )


def test_barcode_lookup_coverage(spark, tables):
    barcodes = [row.barcode or None for row in tables["client_equipment"]]
    barcodes_by_result = plain.group_by_key(
        barcodes,
        lambda barcode: (
            plain.lookup_device(tables, barcode).result if barcode else "no_barcode"
        ),
    )
    expected = [
        (
            result,
            len(set(barcodes_by_result[result]) - {None}),
            len(barcodes_by_result[result]),
            len(barcodes_by_result[result]) / len(barcodes) if barcodes else None,
        )
        for result in (
            "found",
            "no_data",
            "network_error",
            "not_requested",
            "no_barcode",
        )
    ]
    assert_rows(devices.barcode_lookup_coverage(spark, tables.folder), expected)


def test_equipment_device_fallback_link(spark, tables):
    category_counts = Counter(
        plain.drop_nulls(
            plain.lookup_device(tables, key).category
            for key in plain.get_request_keys(tables, "udi")
        )
    )
    expected = []
    for asset in tables["client_equipment"]:
        if (record := plain.lookup_device(tables, asset.barcode)).result == "found":
            expected.append(
                (
                    asset.asset_id,
                    "barcode",
                    record.company,
                    record.model,
                    record.category,
                    category_counts.get(record.category),
                )
            )
        elif not asset.barcode and asset.category in category_counts:
            expected.append(
                (
                    asset.asset_id,
                    "category",
                    None,
                    None,
                    asset.category,
                    category_counts[asset.category],
                )
            )
        else:
            expected.append((asset.asset_id, "none", None, None, None, None))
    assert_rows(devices.equipment_device_fallback_link(spark, tables.folder), expected)
