"""Tests for name-based record linkage against a brute-force reference that scores every pair."""

from collections import Counter
from datetime import datetime

import pytest
from gradewell.plans import link_upkeep
from gradewell.plans.entities_sql import CURRENT_ACCOUNTS
from gradewell.plans.rfm_sql import RFM_SEGMENTS
from gradewell.sources.saved_table import SavedTable
from gradewell.streaming.linking import stream_client_link
from tests.support import brute_force as plain
from tests.support.checks import Tables, assert_rows
from tests.support.odd_tables import generate_edge_case_rows, write_input_tables


def expected_refreshed_links(tables, links):
    """Yield the expected refresh result for each ``(client, linked hospital ID, score)`` tuple in ``links``."""
    registry_entries = sorted(plain.merged_registry(tables).items())
    hospitals = [
        plain.Listed(None, None, None, ykiho, *fields)
        for ykiho, fields in registry_entries
    ]
    for client, old_ykiho, old_score in links:
        score, rows = plain.find_best_matches(client.client_name, hospitals)
        best_ids = [row.ykiho for row in rows] or [None]
        ykiho = old_ykiho if old_ykiho in best_ids else best_ids[0]
        yield client.client_id, old_ykiho, old_score, ykiho, score, ykiho != old_ykiho


def test_client_link_refresh_on_initial_and_updated_tables(spark, tables, tmp_path):
    links = [
        (client, rows[0].ykiho, score)
        for client, score, rows in plain.best_matches(tables)
    ]
    expected = list(expected_refreshed_links(tables, links))
    assert_rows(
        link_upkeep.client_link_refresh(spark, tables.folder, str(tmp_path)), expected
    )
    saved_df = SavedTable(spark, str(tmp_path / "client_links")).read()
    assert_rows(
        saved_df.select("client_id", "ykiho", "score"),
        [(row[0], *row[3:5]) for row in expected],
    )

    new_data = generate_edge_case_rows(seed=99)
    updates = [
        (10**9 + row[0], *row[1:-1], datetime(2026, 1, 1))
        for row in new_data["client_accounts"][:30]
    ]
    new_tables = Tables(
        write_input_tables(
            tmp_path / "later",
            **new_data | {"client_accounts": tables["client_accounts"] + updates},
        )
    )
    old_links = {
        (row.client_id, row.name_key): (row.ykiho, row.score)
        for row in saved_df.collect()
    }
    clients = [
        row for row in new_tables.sql(CURRENT_ACCOUNTS) if row.client_name is not None
    ]
    links = [
        (
            row,
            *old_links.get(
                (row.client_id, plain.sorted_words(row.client_name)), (None, None)
            ),
        )
        for row in clients
    ]
    assert_rows(
        link_upkeep.client_link_refresh(spark, new_tables.folder, str(tmp_path)),
        expected_refreshed_links(new_tables, links),
    )


def test_stream_client_link(spark, tables, tmp_path):
    expected = []
    for record in tables["client_accounts"]:
        if candidates := plain.find_candidates_in_area(tables, record):
            score, hospital = candidates[0]
            is_confident = (
                score >= 90 and Counter(score for score, _ in candidates)[score] == 1
            )
            expected.append(
                (
                    *record[:2],
                    hospital.ykiho,
                    score,
                    "linked" if is_confident else "review",
                )
            )
        else:
            expected.append((*record[:2], None, None, "unmatched"))
    assert_rows(stream_client_link(spark, tables.folder, str(tmp_path)), expected)
    assert_rows(
        SavedTable(spark, str(tmp_path / "link_reviews")).read(),
        [row for row in expected if row[-1] == "review"],
    )


def graded_accounts(tables):
    grades = {
        row.ykiho: (row.rfm_score, row.segment) for row in tables.sql(RFM_SEGMENTS)
    }
    for account in tables.sql(CURRENT_ACCOUNTS):
        _, name, score, ykiho = plain.record_links(tables).get(
            account.record_id, [None] * 4
        )
        features = plain.fresh_features(tables).get(ykiho, [None] * 4)[1:4]
        yield account.client_id, account.client_name, ykiho, name, score, *features, *grades.get(
            ykiho, (None, None)
        )
