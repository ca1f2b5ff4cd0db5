import tracemalloc
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit, struct

from gradewell.functions import aggregates, dates, significance, text
from gradewell.functions.xml_items import xml_item_count, parse_xml_page
from gradewell.operators.picks import count_copies
from gradewell.plans.rfm import LOYAL, POTENTIAL, RISK, VIP, segment_label
from tests.support import textbook
from tests.support.checks import assert_rows, evaluate


def assert_cases(spark, expression, cases, value_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, value_type))) == cases


def test_name_key_sorts_tokens_by_code_point(spark):
    assert_cases(
        spark,
        text.name_key,
        {
            "b\u3000a\u00a0 B": "B a b",
            "😀 \uff21": "\uff21 😀",
            " \t": "",
            "a\u200bb": "a\u200bb",
            None: None,
        },
    )


def test_area_of_returns_first_two_address_tokens(spark):
    assert_cases(
        spark,
        text.area_of,
        {" 가람시\u3000중구 솔길": "가람시 중구", "가람시": None, "": None, None: None},
    )


def test_parse_count_accepts_only_ascii_digits(spark):
    invalid_cases = dict.fromkeys(
        ["2.0", "-1", "", "5\n", "\t5", "٣", "1234567890", None]
    )
    assert_cases(
        spark,
        text.parse_count,
        {"03": 3, "  4 ": 4, "999999999": 999_999_999} | invalid_cases,
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_days_since_rounds_down_in_any_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    cases = {
        datetime(2025, 6, 29, 12): 0,
        datetime(2025, 6, 30): 0,
        datetime(2025, 6, 30, 0, 0, 0, 1): -1,
        datetime(2025, 1, 1): 180,
        None: None,
    }
    assert_cases(
        session,
        lambda value: dates.days_since(value, dates.moment("2025-06-30")),
        cases,
        "timestamp_ntz",
    )


def test_strict_date_accepts_only_valid_iso_dates(spark):
    invalid_cases = dict.fromkeys(
        ["2025-02-29", "2025-7-1", "2025-07-01 ", "2025", "0000-01-01"]
    )
    assert_cases(
        spark, dates.strict_date, {"2024-02-29": date(2024, 2, 29)} | invalid_cases
    )


def test_segment_thresholds(spark):
    assert_cases(
        spark,
        segment_label,
        {4: RISK, 5: POTENTIAL, 8: POTENTIAL, 9: LOYAL, 12: LOYAL, 13: VIP, None: None},
        "int",
    )


def test_correlation_labels_and_significance_flag(spark):
    strengths = {
        -0.71: "매우 강한",
        0.7: "강한",
        0.5: "뚜렷한",
        0.3: "약한",
        None: None,
    }
    assert_cases(spark, significance.correlation_strength, strengths, "double")
    assert_cases(
        spark,
        significance.correlation_direction,
        {0.1: "양(+)", 0.0: "음(-)", None: None},
        "double",
    )
    assert_cases(
        spark,
        significance.significance_flag,
        {0.049: True, 0.05: False, None: False},
        "double",
    )


def test_p_values_are_accurate_for_extreme_statistics(spark):
    statistics = [0.0, 0.3, 5.4, 400.0, 1e6]
    p_values = evaluate(
        spark,
        lambda x: struct(
            significance.chi_square_p_value(x, lit(3)),
            significance.f_test_p_value(x, lit(4), lit(900)),
        ),
        statistics,
        "double",
    )
    assert_rows(
        p_values,
        [
            (textbook.chi_square_tail(x, 3), textbook.f_tail(x, 4, 900))
            for x in statistics
        ],
    )


def test_string_and_conditional_aggregates(spark):
    rows = [
        (1, "2", "A", 3),
        (1, "2", "A", 3),
        (1, None, "C", 5),
        (1, "1", "B", None),
        (2, "1", None, None),
    ]
    grouped = count_copies(
        spark.createDataFrame(rows, "key int, code string, name string, n int")
    ).groupBy("key")
    result = grouped.agg(
        aggregates.ordered_concat(
            text.format_count_label("name", "n"), "code", "copies"
        ),
        aggregates.distinct_concat("name"),
        aggregates.any_match_flag(text.contains_term("name", "B")),
        *aggregates.conditional_sums("name", "n", {"c": "C", "absent": "Z"}),
    )
    assert_rows(
        result,
        [
            (1, "C(5), A(3), A(3)", "A, B, C", "Y", 5, 0),
            (2, None, None, "N", None, None),
        ],
    )


def test_exact_mean_does_not_truncate_decimals(spark):
    prices = spark.createDataFrame(
        [(Decimal("0.01"),), (Decimal(0),), (Decimal(0),)], "price decimal(18,2)"
    )
    assert prices.agg(aggregates.exact_mean("price")).first()[0] == pytest.approx(
        0.01 / 3, rel=1e-12
    )


def test_items_are_counted_only_below_the_root_of_well_formed_xml(spark):
    # The malformed bodies are synthetic test data.
    cases = {
        "<r><item/><a><item><item/></item></a></r>": 3,
        "<item/>": 0,
        "<r><![CDATA[<item/>]]></r>": 0,
        "<r><item/>": None,
        "<r/>x": None,
        "": None,
    }
    assert_cases(spark, xml_item_count, cases)


def test_parse_xml_page_python_memory_does_not_scale_with_batch_size(
    spark, monkeypatch
):
    arrow_udf_spy = Mock(wraps=arrow_udf)
    monkeypatch.setattr(F, "arrow_udf", arrow_udf_spy)
    parse_xml_page("body")
    parse_batch = arrow_udf_spy.call_args.args[0]
    body = f"<r>{'<item><a>name</a><b>place</b></item>' * 200}</r>"

    def measure_peak_bytes(count):
        bodies = pa.array([body, None] * count)
        tracemalloc.start()
        try:
            pages, (_, peak) = parse_batch(bodies), tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert pages.field("items").value_lengths().to_pylist() == [200, None] * count
        return peak

    assert 2 * measure_peak_bytes(50) > measure_peak_bytes(500)


def test_parse_xml_page_handles_duplicate_and_empty_tags_in_both_modes(spark):
    body = "<r><item><a> 1 &amp; </a><a><![CDATA[</item>]]></a><b/></item><totalCount>9</totalCount></r>"
    (pages,) = evaluate(
        spark,
        lambda value: array(
            parse_xml_page(value),
            parse_xml_page(value, first_wins=True),
            parse_xml_page(value, ["b"]),
        ),
        [body],
    )
    assert [page["items"] for page in pages] == [
        [{"a": "</item>", "b": None}],
        [{"a": " 1 & ", "b": ""}],
        [{"b": None}],
    ]
    assert pages[0].total_count == "9"
