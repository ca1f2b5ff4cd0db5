import random

import pytest

from gradewell.llm import jobs, jobs_sql
from gradewell.llm.url_filter import classify_urls_by_table
from tests.llm.corpora import documents
from tests.support.checks import assert_rows

# Synthetic URLs with their expected host, path, matching rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    (
        "HTTP://A.Example.ORG/es/x#/y",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    (
        "http://example.org/en/123.html?q",
        "example.org",
        "/en/123.html",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    (
        "http://É.example.com/de/?u=http://example.org/",
        "É.example.com",
        "/de/",
        "com/de/",
        "block",
    ),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("http://example.com//de/\n", "example.com", "//de/\n", None, "allow"),
    ("://com/fr/" + "x/" * 200_000, "com", "/fr/" + "x/" * 200_000, "com/fr/", "allow"),
]


def test_job_supports_large_rules_table(spark, tmp_path):
    rules_df = spark.range(50_000).selectExpr(
        "concat('hot.example/', id, '/') AS rule", "'block' AS verdict"
    )
    pages_df = spark.range(49_990, 50_010).selectExpr(
        "id AS page_id", "concat('http://hot.example/', id, '/a') AS url"
    )
    rules_df.write.parquet(str(tmp_path / "rules.parquet"))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    verdicts_df = jobs.url_verdicts(spark, str(tmp_path), rules_table="rules").select(
        "page_id", "verdict"
    )
    assert_rows(
        verdicts_df,
        [
            (page_id, "block" if page_id < 50_000 else "allow")
            for page_id in range(49_990, 50_010)
        ],
    )


def test_rejects_invalid_rules_in_table(spark):
    rules = [
        (None, "block"),
        ("/path", "block"),
        ("a/", None),
        ("b/", "deny"),
        ("c/", "allow"),
    ]
    with pytest.raises(ValueError, match="4 rules"):
        classify_urls_by_table(
            documents(spark, []),
            spark.createDataFrame(rules, "rule string, verdict string"),
            "text",
        )


def test_job_matches_sql_reference(spark, corpus):
    corpus.assert_matches(
        jobs.url_verdicts(spark, corpus.folder), jobs_sql.URL_VERDICTS
    )
