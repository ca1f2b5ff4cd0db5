"""Test helpers for querying input tables without Spark and comparing rows."""

import csv
import math
from collections import Counter, namedtuple
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from gradewell.sources.tables import SCHEMAS, table_path


class Tables:
    """Expose the input tables in a directory as DuckDB views and as lists of rows."""

    def __init__(self, folder: str, names: Iterable[str] = SCHEMAS):
        self.folder = folder
        self._database = duckdb.connect()
        for name in names:
            self._database.read_parquet(table_path(folder, name)).create_view(name)

    @cache
    def sql(self, query: str) -> list[tuple]:
        result = self._database.sql(query)
        return list(
            map(namedtuple("Row", result.columns, rename=True)._make, result.fetchall())
        )

    def __getitem__(self, table: str) -> list[tuple]:
        return self.sql(f"SELECT * FROM {table}")

    def assert_matches(self, df: DataFrame, query: str) -> None:
        assert df.columns == self._database.sql(query).columns
        assert_rows(df, self.sql(query))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats within a relative ``tolerance``."""
    actual_rows = Counter(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual)
    )
    expected_rows = Counter(map(tuple, expected))
    extra, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(
                left, right, rel_tol=tolerance, abs_tol=0 if left and right else 1e-12
            )
        return left == right

    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"
    for row, expected_row in zip(extra, missing):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"


def read_saved_csv(path: Path) -> tuple[list[str], list[tuple]]:
    """Read the header and rows of a CSV output directory, asserting that each part file starts with a UTF-8 BOM."""
    headers, rows = set(), []
    for part_path in sorted(path.glob("part-*.csv")):
        assert part_path.read_bytes().startswith(b"\xef\xbb\xbf")
        with part_path.open(encoding="utf-8-sig", newline="") as csv_file:
            header, *part_rows = csv.reader(csv_file)
        headers.add(tuple(header))
        rows += map(tuple, part_rows)
    (header,) = headers
    return list(header), rows


def to_csv_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Convert values to strings and nulls to empty strings to match CSV reader output."""
    return [tuple("" if value is None else str(value) for value in row) for row in rows]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable,
    value_type: str = "string",
) -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(expression(df["value"])).collect()]
