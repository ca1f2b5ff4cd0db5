"""Schema-level operators: column naming, type checks, reshaping and unions."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, nanvl
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from gradewell.functions.text import column

CATEGORICAL = "categorical"
NUMERIC = "numeric"
OTHER = "other"
# Spark cannot read back a CSV much wider than this, so maps with more keys are rejected.
MAX_COLUMNS = 20_000


def column_kind(data_type: DataType) -> str:
    """Classify a data type for statistical tests; temporal and boolean types are unsupported (``OTHER``)."""
    if isinstance(data_type, StringType):
        return CATEGORICAL
    return NUMERIC if isinstance(data_type, NumericType) else OTHER


def columns_by_kind(df: DataFrame, kind: str) -> list[str]:
    return [field.name for field in df.schema if column_kind(field.dataType) == kind]


def require_kind(df: DataFrame, kind: str, *names: str) -> None:
    """Raise ``ValueError`` if a column is missing or of the wrong kind, before any Spark job starts."""
    allowed = columns_by_kind(df, kind)
    for name in names:
        if name not in allowed:
            reason = f"is not {kind}" if name in df.columns else "does not exist"
            raise ValueError(
                f"the column {name!r} {reason}; the {kind} columns are {allowed}"
            )


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, since Spark includes NaN in counts and sums."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return nanvl(column(name), lit(None))
    return column(name)


def unpivot_column_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Unpivot pairs of numeric columns into rows of ``pair`` (a zero-based index), ``x`` and ``y``.

    Missing values use pairwise deletion: a row is dropped only from pairs that include the affected column.
    """
    names = sorted({name for pair in pairs for name in pair})
    if not names:
        raise ValueError(
            f"no pair of columns was given; the numeric ones are {columns_by_kind(df, NUMERIC)}"
        )
    require_kind(df, NUMERIC, *names)
    values = df.select(
        *(
            nan_to_null(df, name).cast("double").alias(f"v{i}")
            for i, name in enumerate(names)
        )
    )
    structs = (
        f"struct({i} AS pair, v{names.index(x)} AS x, v{names.index(y)} AS y)"
        for i, (x, y) in enumerate(pairs)
    )
    return values.selectExpr(f"inline(array({', '.join(structs)}))").dropna()


def pair_names(pairs: Sequence[tuple[str, str]]) -> list[Column]:
    """Return ``x_name`` and ``y_name`` columns for the ``pair`` index from ``unpivot_column_pairs``."""
    return [
        lit(list(side))[col("pair")].alias(name)
        for side, name in zip(zip(*pairs), ("x_name", "y_name"))
    ]


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Add a numeric suffix to names that collide with an earlier or reserved name. Case-insensitive, like Spark."""
    seen = {name.casefold() for name in reserved}
    unique_names = []
    for name in names:
        base_name = candidate = name or "unnamed"
        suffix = 1
        while candidate.casefold() in seen:
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        seen.add(candidate.casefold())
        unique_names.append(candidate)
    return unique_names


def clean_column_names(df: DataFrame) -> DataFrame:
    """Remove every ``*`` from the column names, then trim surrounding whitespace."""
    return df.toDF(
        *deduplicate_column_names(name.replace("*", "").strip() for name in df.columns)
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact name match; unmapped columns keep their names."""
    return df.toDF(
        *deduplicate_column_names(mapping.get(name, name) for name in df.columns)
    )


def build_column_name_map(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each case-sensitive name to a unique column name, independent of input order.

    Among names that differ only in case, the one closest to lowercase is unchanged and the rest get numeric suffixes.
    """
    ordered = sorted(set(names), reverse=True)
    canonical_names = {name.casefold(): name for name in reversed(ordered)}
    ordered.sort(key=lambda name: canonical_names[name.casefold()] != name)
    return dict(zip(ordered, deduplicate_column_names(ordered, reserved)))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by exact column name, keeping duplicate rows and filling missing columns with null.

    Columns whose names differ only in case stay separate and are named by ``build_column_name_map``.
    """
    batches = list(batches)
    name_map = build_column_name_map(
        name for batch in batches for name in batch.columns
    )
    renamed = (batch.toDF(*map(name_map.get, batch.columns)) for batch in batches)
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), renamed
    )


def map_keys(df: DataFrame, map_column: str) -> list[str]:
    """Return the distinct keys of a map column, sorted by code point."""
    keys = df.select(explode(F.map_keys(column(map_column))).alias("key")).distinct()
    key_rows = keys.orderBy("key").take(MAX_COLUMNS + 1)
    if len(key_rows) > MAX_COLUMNS:
        raise ValueError(
            f"{map_column} has over {MAX_COLUMNS} different keys, too many for a column each"
        )
    return [row.key for row in key_rows]


def expand_map_column(
    df: DataFrame,
    map_column: str,
    keys: Sequence[str] | None = None,
    *,
    expected: Collection[str] = (),
) -> DataFrame:
    """Replace a map column with one column per key, null where absent. Omitting ``keys`` runs one job to find them.

    Among keys that differ only in case, an ``expected`` key keeps its name and the rest get numeric suffixes.
    """
    keys = map_keys(df, map_column) if keys is None else keys
    entries = column(map_column)
    other_cols = [name for name in df.columns if name != map_column]
    keys_by_priority = sorted(keys, key=lambda key: key not in expected)
    name_map = dict(
        zip(keys_by_priority, deduplicate_column_names(keys_by_priority, other_cols))
    )
    return df.select(*map(column, other_cols), *(entries[key] for key in keys)).toDF(
        *other_cols, *map(name_map.get, keys)
    )
