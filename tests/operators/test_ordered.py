"""Tests for quantiles and running aggregates, whose groups span multiple tasks on the large-data code path."""

import random

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from gradewell.operators.inference import with_q_values
from gradewell.operators.quantiles import (
    box_plot_summary,
    exact_quantiles,
    quantile_bin,
)


@pytest.mark.parametrize(
    "values", [range(1, 11), range(1, 7), [1, 1, 2, 2, 2, 3, 4, 4, 5, 7, 7, 8, 9]]
)
def test_quantile_bins_match_pandas_qcut(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value long")
    bin_edges = exact_quantiles(df, [], "value", 5).first().floors
    bins_df = df.select(quantile_bin(col("value"), list(map(lit, bin_edges[1:-1]))))
    assert [row[0] for row in bins_df.collect()] == list(
        pd.qcut(list(values), 5, labels=False) + 1
    )
