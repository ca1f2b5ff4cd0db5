"""Statistical tests for factors associated with a client's grade."""

from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from gradewell.functions.significance import chi_square_p_value, significance_flag
from gradewell.functions.text import column
from gradewell.operators import inference
from gradewell.operators.columns import (
    CATEGORICAL,
    NUMERIC,
    union_batches,
    columns_by_kind,
)
from gradewell.operators.joins import join_lookup
from gradewell.operators.profiling import reindex_levels
from gradewell.operators.quantiles import box_plot_summary
from gradewell.operators.regression import bootstrap_band, bootstrap_bands, linear_fit
from gradewell.plans.entities import read_hospitals, read_staff_grades
from gradewell.plans.features import (
    NUMERIC_FEATURES,
    HOSPITAL_FEATURE_COLUMNS,
    hospital_feature_master,
    read_dialysis_flags,
)
from gradewell.plans.rfm import METRICS, VIP, read_metrics, read_segments
from gradewell.sources.files import save_table
from gradewell.sources.tables import read_table
from gradewell.workspace import (
    checkpoint,
    run_concurrently,
    materialize,
    resolve_output_folder,
)

F_STATISTIC_TOLERANCE = 1e-9
VARIABLE_PAIRS = tuple(combinations(sorted([*METRICS, *NUMERIC_FEATURES]), 2))


def _read_metrics_with_staff_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_metrics(spark, data_dir).join(
        read_staff_grades(spark, data_dir), "ykiho"
    )


def _read_metrics_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_metrics(spark, data_dir).join(
        hospital_feature_master(spark, data_dir), "ykiho", "left"
    )


def chi_square_dialysis_by_segment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test whether dialysis machine ownership is independent of segment and save ``observed_counts``."""
    clients = read_segments(spark, data_dir).join(
        read_dialysis_flags(spark, data_dir), "ykiho"
    )
    result_df, counts_df = inference.chi_square_test(
        clients, "has_dialysis_machine", "segment"
    )
    save_table(counts_df, f"{resolve_output_folder(spark, output_dir)}/observed_counts")
    return result_df


def grade_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate staff grades and computed segments, with observed and expected counts for a heat map."""
    clients = read_segments(spark, data_dir).join(
        read_staff_grades(spark, data_dir), "ykiho"
    )
    return inference.contingency_table(
        clients, "staff_grade", "segment"
    ).withColumnRenamed("row_share", "grade_share")


def anova_revenue_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean revenue differs between staff-assigned client grades."""
    return inference.anova_oneway(
        _read_metrics_with_staff_grades(spark, data_dir), "staff_grade", "monetary"
    )


def revenue_box_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for client revenue per staff grade, to accompany the ANOVA."""
    return box_plot_summary(
        _read_metrics_with_staff_grades(spark, data_dir), "staff_grade", "monetary"
    )


def grade_pair_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of staff grades for a significant difference in mean revenue."""
    comparisons = inference.pairwise_anova(
        _read_metrics_with_staff_grades(spark, data_dir), "staff_grade", "monetary"
    )
    return comparisons.withColumnsRenamed({"level_a": "grade_a", "level_b": "grade_b"})


def rfm_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the pairwise correlations of the RFM metrics and label their strength and direction."""
    return inference.pearson_tests(
        read_metrics(spark, data_dir), list(combinations(METRICS, 2))
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of sales metrics and numeric hospital features across clients."""
    return inference.pearson_tests(
        _read_metrics_with_features(spark, data_dir), VARIABLE_PAIRS
    ).drop("strength", "direction")


def numeric_pair_bands(
    spark: SparkSession, data_dir: str, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute the regression line and 95% confidence band for each pair of sales metrics and numeric features."""
    return bootstrap_bands(
        _read_metrics_with_features(spark, data_dir),
        VARIABLE_PAIRS,
        resamples=resamples,
        seed=seed,
    )


def run_factor_tests(clients: DataFrame, outcome_col: str) -> DataFrame:
    """Test each feature against a categorical outcome: chi-square for categorical features, ANOVA for numeric.

    Features are batched by test type, so ``clients`` is scanned once per type.
    """

    def run_tests_for_kind(kind: str, features: list[str]) -> DataFrame:
        unpivoted_df = clients.unpivot(
            outcome_col, list(map(column, features)), "feature", "_value"
        )
        if kind == CATEGORICAL:
            test_name = "chi_square"
            results_df = inference.chi_square_tests(
                unpivoted_df, ["feature"], "_value", outcome_col
            )
        else:
            test_name = "anova"
            results_df = inference.anova_tests(
                unpivoted_df, ["feature"], outcome_col, "_value"
            )
        results_df = results_df.withColumnsRenamed(
            {"chi_square": "statistic", "f_statistic": "statistic"}
        )
        reindexed_df = reindex_levels(results_df, "feature", features, "position")
        return reindexed_df.selectExpr(
            "feature",
            f"'{test_name}' AS test_name",
            "coalesce(n, 0) AS n",
            "statistic",
            "p_value",
        )

    features_by_kind = {
        kind: columns_by_kind(clients.drop(outcome_col), kind)
        for kind in (CATEGORICAL, NUMERIC)
    }
    result_dfs = run_concurrently(
        clients.sparkSession,
        *(
            partial(run_tests_for_kind, kind, features)
            for kind, features in features_by_kind.items()
            if features
        ),
    )
    return union_batches(result_dfs).withColumn(
        "significant", significance_flag(col("p_value"))
    )


def segment_factor_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test all hospital features for association with client segment in a single run."""
    clients = read_segments(spark, data_dir).join(
        hospital_feature_master(spark, data_dir), "ykiho"
    )
    return run_factor_tests(
        checkpoint(clients.select("segment", *HOSPITAL_FEATURE_COLUMNS)), "segment"
    )


def equipment_grade_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each equipment type for association between ownership and VIP status.

    Only owners are counted per type; non-owner counts are derived from the marginal totals.
    """
    equipment = read_table(spark, data_dir, "hospital_equipment", "ykiho", "equip_name")
    clients = read_segments(spark, data_dir).join(
        equipment.select("ykiho").distinct(), "ykiho"
    )
    clients = materialize(
        clients.select("ykiho", (col("segment") == VIP).alias("is_vip")),
        vips=count_if("is_vip"),
    )
    client_count, vip_count = (
        lit(total).cast("bigint") for total in (clients.rows, clients.metrics["vips"])
    )
    by_equipment = join_lookup(
        equipment.dropna().distinct(), clients, ["ykiho"], "inner"
    ).groupBy("equip_name")
    owners = col("owners")
    vip_owners = col("vip_owners")
    contingency_df = by_equipment.agg(
        expr("count(1) AS owners"), expr("count_if(is_vip) AS vip_owners")
    ).withColumns(
        {
            "non_owners": client_count - owners,
            "vip_non_owners": vip_count - vip_owners,
            "chi_square": inference.yates_chi_square(
                vip_owners, owners, vip_count, client_count
            ),
        }
    )
    results_df = contingency_df.withColumn(
        "p_value", chi_square_p_value(col("chi_square"), lit(1))
    )
    return results_df.withColumn("significant", significance_flag(col("p_value")))


def product_demand_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean quantity per sales line differs between hospital classes, for all products at once.

    Significance is based on the false discovery rate to correct for multiple testing.
    """
    sales = read_table(
        spark, data_dir, "sales_transactions", "sku", "ykiho", "quantity"
    )
    sales = sales.filter("quantity > 0").dropna()
    sales_with_class = join_lookup(
        sales,
        read_hospitals(spark, data_dir).select("ykiho", "class_name"),
        ["ykiho"],
        "inner",
    )
    results_df = inference.anova_tests(
        sales_with_class, ["sku"], "class_name", "quantity", F_STATISTIC_TOLERANCE
    )
    return inference.with_q_values(results_df, "sku").withColumn(
        "significant", significance_flag(col("q_value"))
    )


def amount_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for sales line amounts per client segment."""
    sales = read_table(spark, data_dir, "sales_transactions", "ykiho", "amount")
    return box_plot_summary(
        join_lookup(sales, read_segments(spark, data_dir), ["ykiho"], "inner"),
        "segment",
        "amount",
    )


def frequency_monetary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of monetary value on purchase frequency, with standard errors."""
    return linear_fit(read_metrics(spark, data_dir), "frequency", "monetary")


def fit_bootstrap_band(
    spark: SparkSession, data_dir: str, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute the 95% bootstrap confidence band for the regression of monetary value on frequency."""
    return bootstrap_band(
        read_metrics(spark, data_dir),
        "frequency",
        "monetary",
        resamples=resamples,
        seed=seed,
    )
