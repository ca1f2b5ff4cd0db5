"""Top-N selection and deduplication per key.

Spark plans a filter on a row number as a window group limit that runs both before and after the
shuffle. Each input partition therefore shuffles at most ``n`` rows per key, even for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding each row's occurrence count as ``copies``."""
    return df.groupBy(*df.columns).agg(expr("count(1) AS copies"))
