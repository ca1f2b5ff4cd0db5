"""Train and apply models for revenue, churn, record linkage and client segmentation."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    get,
    inline,
    lit,
    transform,
    translate,
    when,
)

from gradewell.functions.similarity import similarity
from gradewell.functions.text import words
from gradewell.operators.joins import join_group_aggregates
from gradewell.operators.learning import (
    LinearModel,
    evaluate_classifier,
    fit_kmeans_centres,
    fit_linear_model,
    nearest_centre,
    standardize_columns,
)
from gradewell.plans.entities import read_current_accounts, read_hospitals
from gradewell.plans.features import NUMERIC_FEATURES, hospital_feature_master
from gradewell.plans.linking import hospital_shortlists, match_candidates
from gradewell.plans.rfm import (
    METRICS,
    VIP,
    read_graded_clients,
    read_sales,
    read_segments,
)
from gradewell.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)

FIRST_YEAR_DAYS, CHURN_DAYS = 365, 180

# Each model's features, as SQL expressions over hospital, client or candidate pair rows.
HOSPITAL_FEATURE_EXPRS = {
    "dialysis": "double(has_dialysis_machine <=> 'Y')",
    **{
        f"log_{feature}": f"log1p(greatest({feature}, 0))"
        for feature in NUMERIC_FEATURES
    },
}
REVENUE_FEATURE_EXPRS = HOSPITAL_FEATURE_EXPRS | {
    f"no_{feature}": f"double({feature} IS NULL)"
    for feature in ("total_doctors", "total_equip_count", "vip_beds")
}
CHURN_FEATURE_EXPRS = {
    "log_silence": "log1p(silence)",
    "silent_years": "least(silence / 365, 1)",
    "log_tenure": "log1p(tenure)",
    "log_purchase_days": "log1p(purchase_days)",
    "log_days_in_quarter": "log1p(days_in_quarter)",
    "log_days_in_half_year": "log1p(days_in_half_year)",
    "log_missed_purchases": "log1p(silence * purchase_days / (tenure - silence + 30))",
    "log_spend": "log1p(greatest(spend, 0)) / 10",
}
LINK_FEATURE_EXPRS = {
    "name_gain": "(score - 60) / 10",
    "name_lag": "(best_score - score) / 10",
    "same_name": "double(score = 100)",
    "address_gain": "(address_score - 60) / 10",
    "address_lag": "(best_address_score - address_score) / 10",
    "on_same_street": "double(same_street)",
    "at_same_number": "double(same_number)",
    "rival_on_street": "double(anyone_on_street AND NOT same_street)",
    "without_street": "double(no_street)",
    "name_gain_without_street": "if(no_street, (score - 60) / 10, 0)",
    "name_is_contained": "double(contained)",
    "log_candidates": "ln(candidates)",
}


def _with_features(df: DataFrame, feature_exprs: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        "*", *(f"double({expr}) AS {name}" for name, expr in feature_exprs.items())
    )


def _compute_first_year_revenue(sales: DataFrame) -> DataFrame:
    """Return each client's first sale time (``start``) and its ``revenue`` over the following year."""
    valid_sales = sales.select("ykiho", "sales_date", "amount").dropna(
        subset=["ykiho", "sales_date"]
    )
    sales_by_timestamp = valid_sales.groupBy("ykiho", "sales_date").agg(
        F.expr("sum(amount) AS amount")
    )
    sales_with_start = join_group_aggregates(
        sales_by_timestamp, "ykiho", F.expr("min(sales_date) AS start")
    )
    first_year_sales = sales_with_start.filter(
        f"sales_date < start + INTERVAL {FIRST_YEAR_DAYS} DAYS"
    )
    return first_year_sales.groupBy("ykiho", "start").agg(
        F.expr("sum(amount) AS revenue")
    )


def new_client_revenue_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: str = "2023-07-01",
    test_before: str = "2024-07-01",
) -> DataFrame:
    """Predict each hospital's log first-year revenue from its public features using ridge regression.

    Clients are split into train and test sets by first sale date. Saves ``revenue_model.json``.
    """
    data_split = (
        when(col("start") < train_before, "train")
        .when(col("start") < test_before, "test")
        .otherwise("score")
    )
    hospitals = hospital_feature_master(spark, data_dir).join(
        _compute_first_year_revenue(read_sales(spark, data_dir)), "ykiho", "left"
    )
    hospitals = _with_features(hospitals, REVENUE_FEATURE_EXPRS).withColumn(
        "data_split", data_split
    )
    label_expr = "if(data_split = 'score', NULL, log1p(greatest(revenue, 0))) AS actual"
    hospitals = checkpoint(
        hospitals.selectExpr(
            "ykiho", "data_split", label_expr, "class_name", *REVENUE_FEATURE_EXPRS
        )
    )

    model = fit_linear_model(
        hospitals.filter("data_split = 'train'"),
        "actual",
        list(REVENUE_FEATURE_EXPRS),
        ["class_name"],
    )
    model.save(spark, f"{resolve_output_folder(spark, output_dir)}/revenue_model.json")
    predictions = hospitals.select(
        "ykiho", "data_split", "actual", model.predict().alias("predicted")
    )
    mae_exprs = (
        avg(F.abs(col("actual") - prediction))
        for prediction in (col("predicted"), model.training_mean)
    )
    model_mae, baseline_mae = (
        predictions.filter("data_split = 'test'").agg(*mae_exprs).first()
    )
    log.info(
        "mean absolute error on the test clients: %s, against %s for always predicting the mean",
        model_mae,
        baseline_mae,
    )
    return predictions


def predict_revenue(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Score every registered hospital with a saved revenue model."""
    hospitals = _with_features(
        hospital_feature_master(spark, data_dir), REVENUE_FEATURE_EXPRS
    )
    return hospitals.select(
        "ykiho", LinearModel.load(spark, model_path).predict().alias("predicted")
    )


def build_churn_features(sales: DataFrame, cutoffs: Sequence[str]) -> DataFrame:
    """For each ``cutoff`` and client, build features from earlier sales and the ``churned`` label from later ones."""
    daily_sales = sales.dropna(subset=["ykiho", "sales_date"]).groupBy(
        "ykiho", col("sales_date").cast("date").alias("day")
    )
    daily_sales = daily_sales.agg(F.expr("sum(amount) AS amount")).withColumn(
        "cutoff", explode(lit(sorted(set(cutoffs))))
    )
    histories = daily_sales.withColumn(
        "age", F.expr("datediff(date(cutoff), day)")
    ).groupBy("cutoff", "ykiho")
    histories = histories.agg(
        F.expr("min(age) FILTER (WHERE age > 0) AS silence"),
        F.expr("max(age) AS tenure"),
        F.expr("count_if(age > 0) AS purchase_days"),
        F.expr("count_if(age BETWEEN 1 AND 90) AS days_in_quarter"),
        F.expr("count_if(age BETWEEN 1 AND 180) AS days_in_half_year"),
        F.expr("sum(amount) FILTER (WHERE age > 0) AS spend"),
        F.expr(f"NOT bool_or(age <= 0 AND age > -{CHURN_DAYS}) AS churned"),
    )
    return _with_features(histories.filter("purchase_days > 0"), CHURN_FEATURE_EXPRS)


def client_churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_at: str = "2024-07-01",
    score_at: str = "2025-01-01",
) -> DataFrame:
    """Train a churn classifier at the ``learn_at`` cutoff and predict each client's churn probability at ``score_at``.

    Saves ``churn_model.json``.
    """
    features = checkpoint(
        build_churn_features(read_sales(spark, data_dir), [learn_at, score_at])
    )
    model = fit_linear_model(
        features.filter(col("cutoff") == learn_at),
        "churned",
        list(CHURN_FEATURE_EXPRS),
        logistic=True,
    )
    model.save(spark, f"{resolve_output_folder(spark, output_dir)}/churn_model.json")
    predictions = features.filter(col("cutoff") == score_at).select(
        "ykiho", "churned", model.predict().alias("churn_probability")
    )
    log.info(
        "churn model at %s: %s",
        score_at,
        evaluate_classifier(predictions, "churned", "churn_probability"),
    )
    return predictions


def predict_churn(
    spark: SparkSession, data_dir: str, model_path: str, cutoff: str
) -> DataFrame:
    """Score clients at the given cutoff with a saved churn model."""
    features = build_churn_features(read_sales(spark, data_dir), [cutoff])
    return features.select(
        "ykiho",
        LinearModel.load(spark, model_path).predict().alias("churn_probability"),
    )


def add_link_features(candidates: DataFrame) -> DataFrame:
    """Add name and address similarity features to each pair, absolute and relative to the client's other candidates."""
    client_tokens, hospital_tokens = (
        words(translate(address, ",", " ")) for address in ("address", "match.address")
    )
    client_name, hospital_name = (
        concat_ws("", words(name)) for name in ("client_name", "match.hospital_name")
    )
    pairs = candidates.withColumns(
        {
            "address_score": similarity(
                concat_ws(" ", client_tokens), concat_ws(" ", hospital_tokens)
            ),
            "same_street": coalesce(
                get(client_tokens, 2) == get(hospital_tokens, 2), lit(False)
            ),
            "same_number": coalesce(
                get(client_tokens, 3) == get(hospital_tokens, 3), lit(False)
            ),
            "no_street": get(client_tokens, 2).isNull()
            | get(hospital_tokens, 2).isNull(),
            "contained": hospital_name.contains(client_name)
            | client_name.contains(hospital_name),
        }
    )
    client_window = Window.partitionBy("client_id")
    window_aggregates = {
        "best_score": F.max("score").over(client_window),
        "best_address_score": F.max("address_score").over(client_window),
        "anyone_on_street": F.max("same_street").over(client_window),
        "candidates": count("*").over(client_window),
    }
    return _with_features(pairs.withColumns(window_aggregates), LINK_FEATURE_EXPRS)


def _load_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    shortlists = hospital_shortlists(read_hospitals(spark, data_dir))
    accounts = read_current_accounts(spark, data_dir)
    clients = accounts.select(
        "client_id", "client_name", "address", "ykiho", "updated_at"
    )
    return add_link_features(match_candidates(clients, shortlists))


def client_link_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: str = "2024-07-01",
) -> DataFrame:
    """Learn from hand-confirmed links which shortlisted hospital is the right one. Saves ``link_model.json``."""
    data_split = (
        when(col("ykiho").isNull(), "score")
        .when(col("updated_at") < train_before, "train")
        .otherwise("test")
    )
    pairs = _load_candidate_pairs(spark, data_dir).select(
        "client_id",
        "match.ykiho",
        data_split.alias("data_split"),
        F.expr("match.ykiho = ykiho AS is_match"),
        *LINK_FEATURE_EXPRS,
    )
    pairs = checkpoint(pairs)
    model = fit_linear_model(
        pairs.filter("data_split = 'train'"),
        "is_match",
        list(LINK_FEATURE_EXPRS),
        logistic=True,
    )
    model.save(spark, f"{resolve_output_folder(spark, output_dir)}/link_model.json")
    predictions = pairs.withColumn("match_probability", model.predict()).drop(
        *LINK_FEATURE_EXPRS
    )
    test_metrics = evaluate_classifier(
        predictions.filter("data_split = 'test'"), "is_match", "match_probability"
    )
    log.info("link model on the test pairs: %s", test_metrics)
    return predictions


def predict_links(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Score the current candidate pairs with a saved link model."""
    probability = (
        LinearModel.load(spark, model_path).predict().alias("match_probability")
    )
    return _load_candidate_pairs(spark, data_dir).select(
        "client_id", "match.ykiho", probability
    )


def high_grade_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hospital feature's adjusted odds ratio for VIP status using logistic regression.

    Numeric features are transformed with ln(1 + value). Odds ratios are null unless there are both
    VIP and non-VIP clients.
    """
    clients = read_segments(spark, data_dir).join(
        hospital_feature_master(spark, data_dir), "ykiho"
    )
    clients = _with_features(clients, HOSPITAL_FEATURE_EXPRS).withColumn(
        "is_vip", col("segment") == VIP
    )
    model = fit_linear_model(
        clients, "is_vip", list(HOSPITAL_FEATURE_EXPRS), logistic=True
    )
    terms = ("intercept", "has_dialysis_machine", *NUMERIC_FEATURES)
    weights = (
        [model.intercept, *model.coefficients] if model.terms else [None] * len(terms)
    )
    odds_ratios = arrays_zip(
        lit(list(terms)).alias("term"), transform(lit(weights), exp).alias("odds_ratio")
    )
    return spark.range(0, 1, 1, 1).select(
        inline(odds_ratios), lit(model.training_rows).cast("bigint").alias("n")
    )


def rfm_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster clients on their RFM metrics with k-means, as a check on the fixed segment thresholds.

    Clusters are numbered in descending order of spending.
    """
    feature_columns = ("r_z", "f_z", "m_z")
    log_exprs = (
        f"log1p(greatest({metric}, 0)) AS {feature}"
        for metric, feature in zip(METRICS, feature_columns)
    )
    clients = (
        read_graded_clients(spark, data_dir)
        .filter("recency IS NOT NULL")
        .selectExpr("ykiho", "segment", *log_exprs)
    )
    clients = standardize_columns(clients, feature_columns)
    centres = fit_kmeans_centres(clients, feature_columns, clusters, seed=seed)
    assignments = clients.withColumn(
        "centre", nearest_centre(feature_columns, centres)["number"]
    )

    summary = assignments.groupBy("centre").agg(
        F.expr("count(1) AS clients"),
        *(avg(feature).alias(feature) for feature in feature_columns),
    )
    ranked_clusters = sorted(
        summary.collect(), key=lambda cluster: (-cluster.m_z, cluster.centre)
    )
    for cluster_no, cluster in enumerate(ranked_clusters, start=1):
        feature_means = {
            feature: round(cluster[feature], 3) for feature in feature_columns
        }
        log.info(
            "cluster %d: %d clients around %s",
            cluster_no,
            cluster.clients,
            feature_means,
        )
    ranked_centre_ids = lit([cluster.centre for cluster in ranked_clusters]).cast(
        "array<int>"
    )
    return assignments.withColumn(
        "cluster_no", array_position(ranked_centre_ids, col("centre")).cast("int")
    ).drop("centre")
