"""Train a text quality classifier on labelled documents and score a corpus using table lookups."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, xxhash64

from gradewell.functions.text import column
from gradewell.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from gradewell.llm.arrays import each, to_list_array, map_texts
from gradewell.llm.rows import text_bytes, unwrap_rows, wrap_rows
from gradewell.llm.text_features import FEATURE_NAMES, feature_matrix

log = logging.getLogger(__name__)

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.7
# Fallback log-odds when there are no labels, so that an untrained model accepts every document.
_UNTRAINED_ODDS = 10.0


def _sample(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct rows with the lowest ``draw``, shuffling only about twice that many."""
    approx_id_count = labels.agg(approx_count_distinct("id")).first()[0]
    hashed_labels = labels.withColumn("draw", xxhash64("id") / 2.0**64 + 0.5)
    return (
        hashed_labels.filter(col("draw") * approx_id_count <= 2 * sample_size + 100)
        .distinct()
        .orderBy("draw", "label")
        .limit(sample_size)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit an additive model on text features to predict the binary ``label`` from ``labels``, joined by id.

    Training uses at most ``max_rows`` labelled rows, sampled by a hash of the id; features are
    computed on the executors. Null ids, null labels and labels other than 0 or 1 are excluded.
    Duplicate rows count once; an id with both labels contributes to both classes. If there are no
    valid labels, the model scores every text close to 1.
    """
    parsed_labels = labels.select(
        column(id_column).alias("id"), column(label).try_cast("double").alias("label")
    )
    sampled_labels = _sample(
        parsed_labels.filter("id IS NOT NULL AND label IN (0, 1)"), max_rows
    )
    texts = docs.select(column(id_column).alias("id"), text_bytes(text).alias("text"))
    examples = texts.join(broadcast(sampled_labels), "id")
    features = map_texts(
        lambda batch: to_list_array(list(feature_matrix(batch)), np.float64),
        "array<double>",
        col("text"),
    )
    feature_rows = examples.select(
        "draw", "label", features.alias("features")
    ).distinct()
    training_data = (
        feature_rows.orderBy("draw", "label", "features").limit(max_rows).toArrow()
    )
    if not training_data.num_rows:
        log.warning(
            "no document has a usable label, so the quality model accepts everything"
        )
        return AdditiveModel(FEATURE_NAMES, _UNTRAINED_ODDS, [])
    log.info(
        "fitting the quality model on %d labelled documents", training_data.num_rows
    )
    return fit_additive_model(
        np.stack(each(training_data["features"])),
        each(training_data["label"]),
        FEATURE_NAMES,
        boosting_params,
    )


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that a text is high quality. The score depends only on the text."""
    if model.feature_names != FEATURE_NAMES:
        raise ValueError("the model was fitted on other features")
    return map_texts(
        lambda texts: pa.array(model.probabilities(feature_matrix(texts))),
        "double",
        text_bytes(text),
    )


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise.

    Texts are never truncated, and null is treated as empty. Rows are scored independently, so duplicates
    get the same score and empty input stays empty. Existing columns with the output names are replaced.
    """
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return unwrap_rows(
        wrap_rows(docs, score=quality_score(text, model)), "score", predicted
    )


def drop_low_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows for which ``score_quality`` predicts 1, with all columns unchanged."""
    return docs.filter(quality_score(text, model) >= threshold)
