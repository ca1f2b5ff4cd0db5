"""Running aggregates over ordered groups that are too large for one task.

A standard window sends a whole group to one task. This module first range-partitions the rows evenly.
Each partition computes a local window aggregate and combines it with the aggregate of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from gradewell.operators.joins import join_lookup
from gradewell.workspace import Stored, materialize

SLICE = "_slice"
# Split timelines about every ROWS_PER_CUT rows, or less often if there would be too many boundaries to broadcast.
ROWS_PER_CUT, MAX_CUTS = 250_000, 100_000


class CombinableAggregate(NamedTuple):
    """An aggregate and a function that merges two of its partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = CombinableAggregate(
    F.sum, lambda left, right: coalesce(left + right, left, right)
)
MIN = CombinableAggregate(F.min, least)
MAX = CombinableAggregate(F.max, greatest)


class OrderedRows:
    """Rows range-partitioned by ``keys`` and then ``order_by``, which should leave few ties."""

    def __init__(
        self,
        frame: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        **metrics: Column,
    ):
        self.keys, self.order = list(keys), list(order_by)
        partitioned = frame.repartitionByRange(*keys, *order_by).withColumn(
            SLICE, spark_partition_id()
        )
        materialized = materialize(partitioned, **metrics)
        self.frame = materialized.frame
        self.metrics = materialized.metrics
        self._has_many_slices = self.frame.rdd.getNumPartitions() > 1

    def running(
        self,
        rows: DataFrame,
        output_col: str,
        agg: CombinableAggregate,
        value: Column,
        *,
        reverse: bool = False,
        exclusive: bool = False,
    ) -> DataFrame:
        """Add the running aggregate of ``value`` within each group as ``output_col``.

        ``rows`` must be ``self.frame``, optionally filtered or with extra columns. ``reverse`` aggregates
        the following rows instead of the preceding ones, and ``exclusive`` excludes the current row.
        """
        direction = desc if reverse else asc
        local_window = Window.partitionBy(SLICE, *self.keys).orderBy(
            *map(direction, self.order)
        )
        local_agg = agg.aggregate(value).over(
            local_window.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
        )
        local_result = rows.withColumn(output_col, local_agg)
        if not self._has_many_slices:
            return local_result

        join_key = struct(SLICE, *self.keys)
        prefix_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = rows.groupBy(SLICE, *self.keys).agg(
            agg.aggregate(value).alias("_total")
        )
        prefix_totals = totals.select(
            join_key.alias("_part"),
            agg.aggregate(col("_total")).over(prefix_window).alias("_carried"),
        )
        # Safe to broadcast: only a group that crosses a boundary has a prefix, so there is at most one row per partition.
        joined = local_result.join(
            broadcast(prefix_totals.filter("_carried IS NOT NULL")),
            join_key == col("_part"),
            "left",
        )
        return joined.withColumn(
            output_col, agg.combine(col(output_col), col("_carried"))
        ).drop("_part", "_carried")


def _partition_timeline(timeline: Stored, key: str) -> DataFrame:
    """Split long timelines at sampled timestamps, seeding each partition with the latest preceding ``_state``.

    Rows are assigned to partitions by binary search over their key's boundaries, which avoids shuffling them.
    """
    rows = timeline.frame.withColumn(SLICE, lit(0))
    if timeline.rows <= ROWS_PER_CUT:
        return rows
    sampled = rows.sample(min(1 / ROWS_PER_CUT, MAX_CUTS / timeline.rows), seed=0)
    boundaries = materialize(
        sampled.groupBy(key).agg(expr("sort_array(collect_set(_time)) AS _cuts")),
        most=expr("coalesce(max(size(_cuts)), 0)"),
    )
    rows = join_lookup(rows, boundaries, [key])
    for bit in reversed(range(boundaries.metrics["most"].bit_length())):
        candidate = f"{SLICE} + {1 << bit}"
        rows = rows.withColumn(
            SLICE,
            expr(f"if(get(_cuts, {candidate} - 1) <= _time, {candidate}, {SLICE})"),
        )

    prior_states = rows.filter("NOT _is_event AND _cuts IS NOT NULL").selectExpr(
        key, f"{SLICE} + 1 AS {SLICE}", "_state"
    )
    partition_ids = boundaries.frame.selectExpr(
        key, f"explode(sequence(0, size(_cuts))) AS {SLICE}"
    )
    grouped_states = prior_states.unionByName(
        partition_ids, allowMissingColumns=True
    ).groupBy(key, SLICE)
    initial_states = grouped_states.agg(
        F.max(F.max("_state"))
        .over(Window.partitionBy(key).orderBy(SLICE))
        .alias("_state")
    )
    return rows.drop("_cuts").unionByName(initial_states, allowMissingColumns=True)


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    event_time_col: str,
    change_time_col: str,
    tiebreak_col: str,
    value_col: str,
) -> DataFrame:
    """Join each event to ``value_col`` from its key's latest change at or before the event time.

    Events and changes are sorted together in one shuffle, so the cost scales with the sum of their row
    counts rather than the product. Events with a null key or timestamp get a null value.
    """
    # Wrapping the key in a struct makes the join null-safe, so events with a null key are partitioned too.
    join_key = struct(key).alias("_key")
    state = struct(change_time_col, tiebreak_col, value_col).alias("_state")
    changes = changes.dropna(subset=[key, change_time_col]).select(
        join_key,
        col(change_time_col).alias("_time"),
        lit(False).alias("_is_event"),
        state,
    )
    tagged_events = events.select(
        "*", join_key, col(event_time_col).alias("_time"), lit(True).alias("_is_event")
    )
    timeline = _partition_timeline(
        materialize(tagged_events.unionByName(changes, allowMissingColumns=True)),
        "_key",
    )
    running_window = (
        Window.partitionBy("_key", SLICE)
        .orderBy("_time", "_is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = timeline.withColumn("_latest", F.max("_state").over(running_window))
    return latest.filter("_is_event").select(
        *events.columns, col("_latest")[value_col].alias(value_col)
    )


def build_validity_periods(
    versions: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive versions with equal ``tracked_cols`` into validity periods (SCD Type 2).

    Expects one version per key and timestamp. ``valid_to`` is exclusive, and null for a key's last period.
    """
    ordered = OrderedRows(
        versions.select(key, time_col, struct(*tracked_cols).alias("_values")),
        [key],
        [time_col],
    )
    with_previous = ordered.running(
        ordered.frame, "_before", MAX, struct(time_col, "_values"), exclusive=True
    )
    period_starts = with_previous.filter("NOT (_before._values <=> _values)")
    periods = ordered.running(
        period_starts, "valid_to", MIN, col(time_col), reverse=True, exclusive=True
    )
    return periods.select(
        key, col(time_col).alias("valid_from"), "valid_to", "_values.*"
    )
