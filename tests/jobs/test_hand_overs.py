"""Tests for jobs that read the output of an upstream job."""

import pytest

from gradewell.plans import explore, file_ingest, hand_overs, marts, registry, rfm
from gradewell.plans.hand_overs_sql import BUNDLE_CLIENT_GRADES
from gradewell.plans.marts_sql import HOSPITAL_FEATURE_MART
from gradewell.plans.rfm_sql import RFM_SEGMENTS
from tests.jobs.test_hand_worked import DAY
from tests.support import brute_force as plain
from tests.support.checks import Tables, assert_rows
from tests.support.odd_tables import write_input_tables


def test_grading_from_published_bundle(spark, tables, tmp_path):
    marts.analysis_bundle_catalog(spark, tables.folder, str(tmp_path))
    tables.assert_matches(
        rfm.rfm_segments(spark, str(tmp_path / "analysis_bundle")), RFM_SEGMENTS
    )


def test_confidence_band_for_arbitrary_columns_counts_duplicate_rows(spark, tmp_path):
    points = spark.range(2000).selectExpr(
        "id % 2 AS `beds (vip)`", "id % 2 * 10 + if(id % 4 < 2, 1, -1) AS spend"
    )
    points.write.parquet(str(tmp_path / "Clients"))
    band = sorted(
        explore.line_fit(
            spark, str(tmp_path), "Clients", "beds (vip)", "spend", band=True
        ).collect()
    )
    # Each endpoint of the fitted line is the mean of 1,000 values with a standard deviation of 1.
    for endpoint, expected_y in ((band[0], 0), (band[-1], 10)):
        assert endpoint.fitted == pytest.approx(expected_y, abs=1e-9)
        assert endpoint.band_high - endpoint.band_low == pytest.approx(
            2 * 1.96 / 1000**0.5, rel=0.1
        )


def test_line_bands_skips_pairs_that_cannot_be_fitted(spark, tmp_path):
    columns = (
        "id AS beds",
        "3 - 2 * id AS spend",
        "7 AS flat",
        "double(NULL) AS blank",
        "'a' AS name",
    )
    spark.range(11).selectExpr(*columns).write.parquet(str(tmp_path / "Clients"))
    bands = explore.line_bands(spark, str(tmp_path), "Clients", resamples=50).filter(
        "grid_no IN (1, 100)"
    )
    assert_rows(
        bands,
        [
            ("beds", "flat", 1, 11, 0.0, 7.0, 7.0, 7.0),
            ("beds", "flat", 100, 11, 10.0, 7.0, 7.0, 7.0),
            ("beds", "spend", 1, 11, 0.0, 3.0, 3.0, 3.0),
            ("beds", "spend", 100, 11, 10.0, -17.0, -17.0, -17.0),
        ],
    )
    for pairs, message in (
        (["beds", "name"], "not numeric"),
        (["beds", "bed"], "does not exist"),
        (["beds"], "no y"),
    ):
        with pytest.raises(ValueError, match=message):
            explore.line_bands(spark, str(tmp_path), "Clients", pairs)


def test_incomplete_bundle_is_rejected_before_writing_output(spark, tmp_path):
    folder = str(tmp_path / "bundle")
    output_dir = tmp_path / "out"
    with pytest.raises(FileNotFoundError, match="no bundle"):
        hand_overs.grade_bundle(spark, folder, str(output_dir))
    for table, message in ("Sales_Data", "no table 'Hospital_Features'"), (
        "Hospital_Features",
        "lacks the columns",
    ):
        spark.createDataFrame([], rfm.SALES_SCHEMA).write.parquet(f"{folder}/{table}")
        with pytest.raises(ValueError, match=message):
            hand_overs.grade_bundle(spark, folder, str(output_dir))
    assert not output_dir.exists()


def test_collection_to_feature_mart(spark, tables, tmp_path):
    hospitals = plain.first_hospital_rows(plain.collected_registry(tables))

    def build_rows(operation, text_tags, count_tags):
        return [
            (
                ykiho,
                *map(record.get, text_tags),
                *(plain.parse_count(record.get(tag)) for tag in count_tags),
            )
            for ykiho in hospitals
            for record in plain.get_detail_records(tables, operation, ykiho)
        ]

    departments = build_rows(
        "dgsbjt_info", ["dgsbjtCd", "dgsbjtCdNm"], ["ddt", "mdeptSdrCnt"]
    )
    warehouse = write_input_tables(
        tmp_path / "expected",
        hospital_departments=[
            (ykiho, hospitals[ykiho][0] or None, *rest) for ykiho, *rest in departments
        ],
        hospital_equipment=build_rows("equip_info", ["eqpCd", "eqpNm"], ["eqpCnt"]),
        hospital_nursing=build_rows(
            "nursing_info", ["gradeCd", "gradeNm", "grade"], []
        ),
        hospital_facilities=build_rows("facility_info", [], ["prmBedCnt", "oprBedCnt"]),
        client_accounts=tables["client_accounts"],
    )
    mart = hand_overs.collection_to_feature_mart(
        spark, tables.folder, str(tmp_path / "out")
    )
    Tables(warehouse).assert_matches(mart, HOSPITAL_FEATURE_MART)


def write_stored_responses(folder, *response_specs):
    """Write input tables with one synthetic API response per ``(operation, key, items)`` tuple."""
    responses = [
        (
            index,
            operation,
            key,
            1,
            1,
            DAY,
            200,
            f"<r>{''.join(f'<item>{item}</item>' for item in items)}</r>",
            None,
        )
        for index, (operation, key, items) in enumerate(response_specs)
    ]
    return write_input_tables(folder, api_responses=responses)


def test_collection_to_feature_mart_ignores_files_from_previous_runs(spark, tmp_path):
    # H1 is at positions 2 and 10, and 10 would sort first if positions were compared as strings.
    listing = [
        "",
        "<ykiho>H1</ykiho><yadmNm>나래</yadmNm>",
        *[""] * 7,
        "<ykiho>H1</ykiho><yadmNm>가람</yadmNm>",
    ]
    response_specs = [
        ("registry", "01", listing),
        (
            "dgsbjt_info",
            "H1",
            [
                "<yadmNm>다솔</yadmNm><dgsbjtCdNm>내과</dgsbjtCdNm><DDT>9</DDT><ddt> 03 </ddt>"
            ],
        ),
        (
            "equip_info",
            "H1",
            [
                "<eqpNm>CT</eqpNm><eqpCnt>2</eqpCnt>",
                "<eqpNm>MRI</eqpNm><eqpCnt>-1</eqpCnt>",
            ],
        ),
    ]
    output_dir = str(tmp_path / "out")
    nulls = [None] * 5
    for num_responses, expected in (
        (3, [("H1", "나래", "내과(3)", "CT(2)", None, 2, "N", *nulls)]),
        (2, [("H1", "나래", "내과(3)", None, None, None, None, *nulls)]),
        (0, []),
    ):
        folder = write_stored_responses(
            tmp_path / f"in{num_responses}", *response_specs[:num_responses]
        )
        assert_rows(
            hand_overs.collection_to_feature_mart(spark, folder, output_dir), expected
        )


def test_error_names_missing_upstream_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="hospital_basic_info"):
        registry.read_listed_hospitals(spark, f"{tmp_path}/hospital_basic_info.csv")
    with pytest.raises(FileNotFoundError, match="no bundle"):
        file_ingest.read_standardized_details(
            spark, f"{tmp_path}/hospital_detail_combined", ["equip_info"]
        )
