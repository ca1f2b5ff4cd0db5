"""Regression and clustering.

A fitted model is stored as plain coefficients, so scoring is an ordinary column expression and
a saved model is one small, human-readable JSON file.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    expr,
    from_json,
    lit,
    struct,
)

from gradewell.operators.profiling import value_counts
from gradewell.operators.running import SUM, OrderedRows
from gradewell.sources import files
from gradewell.workspace import Stored, materialize

# A model stores one coefficient per level. Higher-cardinality columns are treated as identifiers and rejected.
MAX_LEVELS = 50_000
ROWS_PER_TRAINING_TASK = 100_000
_MAX_LOG_ODDS = 30.0
_MAX_PASSES = 100


@dataclass(frozen=True)
class Term:
    """A numeric column or, with ``level``, the indicator of one value of a categorical column."""

    column: str
    level: str | None = None

    def value(self) -> Column:
        source = col(self.column)
        return (source if self.level is None else source.eqNullSafe(self.level)).cast(
            "double"
        )


@dataclass(frozen=True)
class LinearModel:
    terms: Sequence[Term]
    coefficients: Sequence[float]
    intercept: float
    logistic: bool
    training_rows: int
    training_mean: float

    def predict(self) -> Column:
        """Return the predicted value or probability. Null or unseen levels contribute 0."""
        linear_predictor = lit(self.intercept)
        effects = defaultdict(dict)
        for term, weight in zip(self.terms, self.coefficients):
            if term.level is None:
                linear_predictor += term.value() * weight
            else:
                effects[term.column][term.level] = weight
        for col_name, level_weights in effects.items():
            weight_map = from_json(lit(json.dumps(level_weights)), "map<string,double>")
            linear_predictor += coalesce(weight_map[col(col_name)], lit(0.0))
        return 1 / (1 + exp(-linear_predictor)) if self.logistic else linear_predictor

    def save(self, spark: SparkSession, path: str) -> None:
        with files.replacing(spark, path) as staging_path:
            files.create_text(
                spark,
                staging_path,
                json.dumps(asdict(self), ensure_ascii=False, indent=1),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        fields = json.loads(files.read_text(spark, path))
        return cls(**fields | {"terms": [Term(**term) for term in fields["terms"]]})


def _partition_for_training(training_data: Stored) -> DataFrame:
    """Coalesce the training data to limit task overhead across repeated passes."""
    return training_data.frame.coalesce(
        training_data.rows // ROWS_PER_TRAINING_TASK + 1
    )


def _compute_loss_and_derivatives(
    examples: DataFrame, levels: pa.Array, weights: np.ndarray, logistic: bool
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total loss, its gradient and the Hessian's dense-feature columns in one pass.

    Each row of ``examples`` has a label, a level and dense features that start with a constant 1.
    ``weights`` holds the dense coefficients followed by one coefficient for each of ``levels``.
    """
    num_dense = len(weights) - len(levels)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + len(weights) * (1 + num_dense))
        for batch in batches:
            labels = batch["label"].to_numpy()
            features = np.column_stack(batch.columns[2:])
            level_indices = (
                pc.index_in(batch["level"], levels).fill_null(len(levels)).to_numpy()
            )
            linear_predictor = (
                features @ weights[:num_dense]
                + np.r_[weights[num_dense:], 0.0][level_indices]
            )
            if logistic:
                fitted = np.exp(-np.logaddexp(0, -linear_predictor))
                losses = np.logaddexp(0, linear_predictor) - labels * linear_predictor
                curvature = fitted * (1 - fitted)
            else:
                fitted = linear_predictor
                losses = (linear_predictor - labels) ** 2 / 2
                curvature = 1.0
            derivatives = np.vstack([fitted - labels, features.T * curvature])
            level_sums = [
                np.bincount(level_indices, derivative, len(levels) + 1)[:-1]
                for derivative in derivatives
            ]
            sums += np.r_[
                losses.sum(), np.hstack([derivatives @ features, level_sums]).ravel()
            ]
        yield pa.record_batch([np.arange(len(sums)), sums], names=["place", "value"])

    totals = (
        examples.mapInArrow(compute_partial_sums, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    sums = np.array([value for _, value in sorted(totals.collect())])
    derivatives = sums[1:].reshape(1 + num_dense, len(weights))
    return sums[0], derivatives[0], derivatives[1:].T


def _newton_step(
    gradient: np.ndarray, hessian: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step using the Schur complement.

    No row has two levels, so their Hessian block is diagonal and can be eliminated without building it.
    """
    num_dense = hessian.shape[1]
    coupling = hessian[num_dense:]
    diagonal = hessian[num_dense:, 0] + ridge[num_dense:]
    schur_complement = (
        hessian[:num_dense]
        + np.diag(ridge[:num_dense])
        - coupling.T / diagonal @ coupling
    )
    dense_step = np.linalg.solve(
        schur_complement,
        gradient[:num_dense] - coupling.T / diagonal @ gradient[num_dense:],
    )
    return np.r_[dense_step, (gradient[num_dense:] - coupling @ dense_step) / diagonal]


def _fit_newton(
    examples: DataFrame, levels: list[str], logistic: bool, penalty: float
) -> list[float]:
    """Fit with Newton's method, which converges in about ten passes where L-BFGS needs hundreds to get close."""
    ridge = np.r_[0.0, np.full(len(examples.columns) - 3 + len(levels), penalty)]
    weights = np.zeros_like(ridge)
    step = np.zeros_like(ridge)
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        trial_weights = weights - step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            examples, pa.array(levels, pa.string()), trial_weights, logistic
        )
        loss += ridge @ trial_weights**2 / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = _newton_step(gradient + ridge * trial_weights, hessian, ridge)
        if not logistic or np.abs(step).max() < 1e-6:
            return (weights - step).tolist()
    raise RuntimeError(f"the model did not converge in {_MAX_PASSES} passes")


def _get_indicator_terms(df: DataFrame, col_name: str) -> list[Term]:
    level_counts = value_counts(df, col_name).take(MAX_LEVELS + 1)
    if len(level_counts) > MAX_LEVELS:
        raise ValueError(
            f"{col_name} has over {MAX_LEVELS} levels, too many for an effect each"
        )
    return [Term(col_name, row[col_name]) for row in level_counts]


def fit_linear_model(
    df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    *,
    logistic: bool = False,
    penalty: float = 1.0,
) -> LinearModel:
    """Fit a least-squares or logistic regression with L2 regularization.

    The loss includes ``penalty`` times half the sum of squared coefficients. Numeric features must
    be non-null. If the input is empty or has only one distinct label, the model predicts a constant.
    """
    training_data = materialize(
        df.select(
            col(label_col).cast("double").alias("label"),
            *numeric_cols,
            *categorical_cols,
        ),
        mean=avg("label"),
        varies=expr("min(label) < max(label)"),
    )
    mean = training_data.metrics["mean"] if training_data.rows else 0.5 * logistic
    if not training_data.metrics["varies"]:
        return LinearModel(
            [],
            [],
            (2 * mean - 1) * _MAX_LOG_ODDS if logistic else mean,
            logistic,
            training_data.rows,
            mean,
        )

    *dense_groups, sparse_terms = sorted(
        (_get_indicator_terms(training_data.frame, name) for name in categorical_cols),
        key=len,
    ) or [[]]
    dense_terms = [
        *map(Term, numeric_cols),
        *(term for group in dense_groups for term in group),
    ]
    features = (
        term.value().alias(f"input_{index}") for index, term in enumerate(dense_terms)
    )
    level = (col(sparse_terms[0].column) if sparse_terms else lit("")).alias("level")
    examples = _partition_for_training(training_data).select(
        "label", level, lit(1.0).alias("constant"), *features
    )
    intercept, *coefficients = _fit_newton(
        examples, [term.level for term in sparse_terms], logistic, penalty
    )
    return LinearModel(
        dense_terms + sparse_terms,
        coefficients,
        intercept,
        logistic,
        training_data.rows,
        mean,
    )


def evaluate_classifier(
    df: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Return the exact ROC AUC and the mean squared errors of the model and the best constant baseline."""
    score_counts = df.groupBy(col(probability_col).alias("step")).agg(
        expr(f"count_if({label_col}) AS positives"),
        expr(f"count_if(NOT {label_col}) AS negatives"),
    )
    ordered = OrderedRows(score_counts, [], ["step"])
    totals = ordered.running(
        ordered.frame, "negatives_so_far", SUM, col("negatives")
    ).selectExpr(
        "sum(positives)",
        "sum(negatives)",
        "sum(positives * (negatives_so_far - negatives / 2))",
        "sum(positives * pow(1 - step, 2) + negatives * pow(step, 2))",
    )
    positives, negatives, concordant_pairs, sum_squared_error = (
        total or 0 for total in totals.first()
    )
    n = positives + negatives
    return {
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "mean_squared_error": sum_squared_error / n if n else None,
        "constant_mean_squared_error": positives * negatives / n**2 if n else None,
    }


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert columns to z-scores using the population standard deviation. Constant columns become 0."""
    stats_exprs = (
        f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0D))"
        for name in columns
    )
    for name, (mean, stddev) in zip(columns, df.selectExpr(*stats_exprs).first()):
        df = df.withColumn(name, (col(name) - mean) / stddev if stddev else lit(0.0))
    return df


def nearest_centre(
    feature_cols: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and that centre's 1-based ``number``."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - double('{coord!r}'), 2)"
            for name, coord in zip(feature_cols, centre)
        )
        for centre in centres
    )
    candidate_exprs = (
        f"struct({distance} AS distance, {number} AS number)"
        for number, distance in enumerate(distance_exprs, 1)
    )
    return expr(f"array_min(array({', '.join(candidate_exprs)}))")


def fit_kmeans_centres(
    df: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 0
) -> list[list[float]]:
    """Fit k-means and return the centres. With at least ``k`` distinct points, no cluster is empty."""
    points = materialize(
        df.groupBy(*feature_cols).agg(expr("double(count(1)) AS weight"))
    )
    if points.rows <= k:
        return [
            list(point) for point in points.frame.select(*feature_cols).collect()
        ] or [[0.0] * len(feature_cols)]
    # Sort so that the seeded initialization doesn't depend on row order after the shuffle.
    sorted_points = _partition_for_training(points).sortWithinPartitions(*feature_cols)
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(sorted_points)
    model = KMeans(k=k, weightCol="weight", seed=seed, maxIter=200, tol=1e-3).fit(
        vectors
    )
    return fill_empty_clusters(
        points.frame,
        feature_cols,
        [centre.tolist() for centre in model.clusterCenters()],
        k,
    )


def fill_empty_clusters(
    points: DataFrame, feature_cols: Sequence[str], centres: list[list[float]], k: int
) -> list[list[float]]:
    """Reinitialize empty clusters at the points farthest from their assigned centres.

    ``points`` must have more than ``k`` distinct rows.
    """
    while True:
        assignments = points.select(
            nearest_centre(feature_cols, centres).alias("centre"),
            array(*feature_cols).alias("point"),
        )
        farthest_points = (
            assignments.groupBy("centre.number")
            .agg(F.max(struct("centre.distance", "point")).alias("worst"))
            .collect()
        )
        centres = [centres[row.number - 1] for row in sorted(farthest_points)]
        if len(centres) == k:
            return centres
        centres.append(max(row.worst for row in farthest_points).point)
