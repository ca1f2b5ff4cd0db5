"""Simple least-squares linear regression with bootstrap confidence bands."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gradewell.operators.columns import pair_names, unpivot_column_pairs
from gradewell.operators.joins import join_lookup
from gradewell.operators.picks import count_copies
from gradewell.workspace import materialize, estimate_task_count

POINTS_PER_BLOCK, BLOCKS_PER_TASK = 2048, 256
_RESAMPLES_PER_DRAW = 250
_MOMENTS = ("w", "wx", "wy", "wxx", "wxy")
_BAND_COLUMNS = ("fitted", "band_low", "band_high")


def linear_fit(frame: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with ``n``, the coefficients, ``r_squared`` and standard errors; null where undefined."""
    moments = unpivot_column_pairs(frame, [(x, y)]).selectExpr(
        "count(1) AS n",
        "avg(x) AS mean_x",
        "avg(y) AS mean_y",
        "if(min(x) < max(x), regr_sxx(y, x), NULL) AS sxx",
        "if(min(y) < max(y), regr_syy(y, x), 0) AS syy",
        "if(min(y) < max(y), regr_sxy(y, x), 0) AS sxy",
    )
    residual_variance = "if(n > 2, greatest(syy - sxy * sxy / sxx, 0) / (n - 2), NULL)"
    return moments.selectExpr(
        "n",
        "sxy / sxx AS slope",
        "mean_y - sxy / sxx * mean_x AS intercept",
        "if(sxx * syy > 0, least(sxy * sxy / (sxx * syy), 1), NULL) AS r_squared",
        f"sqrt({residual_variance} / sxx) AS slope_stderr",
        f"sqrt({residual_variance} * (try_divide(1, n) + mean_x * mean_x / sxx)) AS intercept_stderr",
    )


def _make_resampler(resamples: int, seed: int):
    def resample_block(key: tuple, block: pa.Table) -> pa.Table:
        """Compute one block's weighted moments for every resample; resample 0 is the original data."""
        pair_id, block_id = (part.as_py() for part in key)
        block = block.sort_by(
            [("x", "ascending"), ("y", "ascending"), ("copies", "ascending")]
        )
        x, y, counts = (block[name].to_numpy() for name in ("x", "y", "copies"))
        terms = np.stack([np.ones_like(x), x, y, x * x, x * y])
        rng = np.random.default_rng([seed, block_id])

        def compute_moments(weights: np.ndarray) -> np.ndarray:
            is_sampled = weights > 0
            min_x = np.where(
                is_sampled.any(axis=1), x[is_sampled.argmax(axis=1)], np.inf
            )
            max_x = np.where(
                is_sampled.any(axis=1),
                x[-1 - is_sampled[:, ::-1].argmax(axis=1)],
                -np.inf,
            )
            return np.vstack(
                [min_x, max_x, np.einsum("rp,mp->mr", weights.astype(float), terms)]
            )

        batch_sizes = np.diff([*range(0, resamples, _RESAMPLES_PER_DRAW), resamples])
        moments = np.hstack(
            [
                compute_moments(counts[None]),
                *(
                    compute_moments(rng.poisson(counts, (n, len(x))))
                    for n in batch_sizes
                ),
            ]
        )
        columns = [
            np.full(resamples + 1, pair_id, np.int32),
            np.arange(resamples + 1),
            *moments,
        ]
        return pa.table(columns, names=["pair", "resample", "low", "high", *_MOMENTS])

    return resample_block


def _fit_lines(moments: DataFrame, *keys: str) -> DataFrame:
    """Fit a line per group. Summing as decimals makes the result independent of task completion order."""
    sums = (
        f"double(sum(cast({name} AS decimal(38,22)))) AS {name}" for name in _MOMENTS
    )
    totals = moments.groupBy(*keys).agg(
        expr("min(low) < max(high) AS varies"), *map(expr, sums)
    )
    slope = "try_divide(w * wxy - wx * wy, w * wxx - wx * wx)"
    return totals.filter("varies").selectExpr(
        *keys, f"{slope} AS slope", f"(wy - {slope} * wx) / w AS intercept"
    )


def _make_band_evaluator(steps: int):
    def evaluate_band(key: tuple, fits: pa.Table) -> pa.Table:
        """Evaluate one pair's fit and band on the grid. ``fits`` has one row per resample regardless of data size."""
        resample_id, slope, intercept = (
            fits.drop_null()[name].to_numpy()
            for name in ("resample", "slope", "intercept")
        )
        predictions = intercept[:, None] + np.outer(slope, np.linspace(0, 1, steps))
        fitted = predictions[resample_id == 0]
        resampled = predictions[resample_id > 0]
        nulls = pa.nulls(steps, pa.float64())
        low, high = (
            np.quantile(resampled, [0.025, 0.975], axis=0)
            if len(resampled)
            else (nulls, nulls)
        )
        grid = {
            "pair": pa.repeat(key[0], steps),
            "grid_no": np.arange(1, steps + 1, dtype=np.int32),
        }
        return pa.table(
            grid
            | {
                "fitted": fitted[0] if len(fitted) else nulls,
                "band_low": low,
                "band_high": high,
            }
        )

    return evaluate_band


def bootstrap_bands(
    frame: DataFrame,
    pairs: Sequence[tuple[str, str]],
    *,
    resamples: int = 2000,
    steps: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Compute each numeric column pair's fitted line and 95% bootstrap band at ``steps`` evenly spaced x values.

    All pairs share one pass over ``frame``. ``n`` counts the rows where both values are present; a pair
    whose x is constant across those rows cannot be fitted and returns no rows.

    The Poisson bootstrap lets blocks of points be resampled independently, so only their moments are
    shuffled. Duplicate points are sampled together, and points are assigned to blocks by hashing their
    coordinates, so a band is independent of both the partitioning and the other pairs.
    """
    if steps < 2 or resamples < 1:
        raise ValueError("a band needs at least two steps and one resample")
    points = materialize(count_copies(unpivot_column_pairs(frame, pairs))).frame
    bound_exprs = (
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in "xy"
        for bound in ("min", "max")
    )
    count_exprs = expr("sum(copies) AS n"), expr(
        f"ceil(count(1) / {POINTS_PER_BLOCK}) AS blocks"
    )
    valid_pairs = (
        points.groupBy("pair").agg(*bound_exprs, *count_exprs).filter("min_x < max_x")
    )
    pair_stats = materialize(valid_pairs, blocks=expr("coalesce(sum(blocks), 0)"))
    scaled = join_lookup(points, pair_stats, ["pair"], "inner").selectExpr(
        "pair",
        "pmod(xxhash64(x, y), blocks) AS block",
        "copies",
        *(
            f"coalesce(try_divide({axis} - min_{axis}, max_{axis} - min_{axis}), 0) AS {axis}"
            for axis in "xy"
        ),
    )

    schema = "pair int, resample long, " + ", ".join(
        f"{name} double" for name in ("low", "high", *_MOMENTS)
    )
    num_partitions = max(
        estimate_task_count(points), pair_stats.metrics["blocks"] // BLOCKS_PER_TASK
    )
    blocks = scaled.repartition(num_partitions, "pair", "block").groupBy(
        "pair", "block"
    )
    fits = _fit_lines(
        blocks.applyInArrow(_make_resampler(resamples, seed), schema),
        "pair",
        "resample",
    )

    schema = "pair int, grid_no int, " + ", ".join(
        f"{name} double" for name in _BAND_COLUMNS
    )
    bands = (
        fits.groupBy("pair")
        .applyInArrow(_make_band_evaluator(steps), schema)
        .filter("fitted IS NOT NULL")
    )
    grid_fraction = f"((grid_no - 1) / {steps - 1})"
    return join_lookup(bands, pair_stats, ["pair"], "inner").select(
        *pair_names(pairs),
        "grid_no",
        "n",
        expr(f"min_x * (1 - {grid_fraction}) + max_x * {grid_fraction} AS x"),
        *(
            expr(f"min_y + {name} * (max_y - min_y) AS {name}")
            for name in _BAND_COLUMNS
        ),
    )


def bootstrap_band(
    frame: DataFrame,
    x: str,
    y: str,
    *,
    resamples: int = 2000,
    steps: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Run ``bootstrap_bands`` for a single column pair. Returns no rows if a line cannot be fitted."""
    band = bootstrap_bands(frame, [(x, y)], resamples=resamples, steps=steps, seed=seed)
    return band.select("grid_no", "x", *_BAND_COLUMNS)
