"""Aggregate expressions with the null handling required by the data marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)


def money_sum(amount: Column | str, precision: int = 28) -> Column:
    """Return the exact sum to two decimal places, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(f"decimal({precision},2)")


def exact_mean(amount: Column | str) -> Column:
    """Compute the mean from the exact sum. ``avg`` would limit a mean of decimals to six decimal places."""
    return try_divide(F.sum(amount).cast("double"), count(amount))


def any_match_flag(predicate: Column) -> Column:
    """Return ``'Y'`` if any row in the group matches the predicate, else ``'N'``."""
    return when(bool_or(predicate), "Y").otherwise("N")


def conditional_sums(
    category_col: str, value_col: str, levels: dict[str, str]
) -> list[Column]:
    """Return one sum per category level: 0 for an absent level, null if all of the group's values are null."""
    zero_or_null = col(value_col) * 0
    return [
        F.sum(
            when(col(category_col) == level, col(value_col)).otherwise(zero_or_null)
        ).alias(name)
        for name, level in levels.items()
    ]


def _join_or_null(entries: Column, separator: str) -> Column:
    return when(size(entries) > 0, array_join(entries, separator))


def distinct_concat(value: Column | str, separator: str = ", ") -> Column:
    """Concatenate a group's distinct non-null strings in code point order; null if there are none."""
    return _join_or_null(sort_array(collect_set(value)), separator)


def ordered_concat(
    entry: Column, order_by: str, copies_col: str | None = None, separator: str = ", "
) -> Column:
    """Concatenate a group's non-null entries, sorted by ``order_by`` (nulls first) and then by value.

    Pass the ``copies`` column from ``count_copies`` as ``copies_col`` to output a duplicated row once
    per occurrence while shuffling and sorting it only once.
    """
    entry_struct = struct(
        order_by, entry.alias("entry"), expr(f"int({copies_col or 1}) AS copies")
    )
    sorted_entries = sort_array(collect_list(when(entry.isNotNull(), entry_struct)))
    return _join_or_null(
        flatten(
            transform(
                sorted_entries, lambda row: array_repeat(row["entry"], row["copies"])
            )
        ),
        separator,
    )
