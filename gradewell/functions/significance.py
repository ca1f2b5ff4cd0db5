"""P-values, significance flags and correlation labels.

Tail probabilities use the Commons Math library bundled with Spark, so they are computed on the
executors and scale to any number of tests.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, try_reflect, when

ALPHA = 0.05
MIN_P_VALUE = 1e-300

# Correlation strength labels: very strong, strong and clear when |r| exceeds these thresholds, otherwise weak.
STRENGTH_BANDS = ((0.7, "매우 강한"), (0.5, "강한"), (0.3, "뚜렷한"))
WEAK_STRENGTH_LABEL = "약한"
POSITIVE, NEGATIVE = "양(+)", "음(-)"


def _tail_probability(class_name: str, method: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    p_value = try_reflect(
        java_class, lit(method), *(arg.cast("double") for arg in args)
    ).cast("double")
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution; 1 for zero degrees of freedom."""
    return when(dof == 0, 1.0).otherwise(
        _tail_probability("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    )


def f_test_p_value(
    statistic: Column, dof_between: Column, dof_within: Column
) -> Column:
    """Return the upper-tail probability of the F distribution; 0 for an infinite statistic."""
    beta_x = try_divide(dof_within, dof_within + dof_between * statistic)
    return when(
        beta_x.isNotNull(),
        _tail_probability(
            "Beta", "regularizedBeta", beta_x, dof_within / 2, dof_between / 2
        ),
    )


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided Student's t-test p-value for a correlation of ``n`` pairs; 1 for two pairs."""
    p_value = _tail_probability(
        "Beta", "regularizedBeta", (1 - r) * (1 + r), (n - 2) / 2, lit(0.5)
    )
    return when(r.isNotNull(), when(n == 2, 1.0).otherwise(p_value))


def significance_flag(p_value: Column, alpha: float = ALPHA) -> Column:
    """Return whether ``p_value < alpha``; false if the test is undefined."""
    return coalesce(p_value < alpha, lit(False))


def correlation_strength(r: Column) -> Column:
    """Return the strength label for a correlation coefficient."""
    bands = [when(F.abs(r) > threshold, label) for threshold, label in STRENGTH_BANDS]
    return coalesce(*bands, when(r.isNotNull(), WEAK_STRENGTH_LABEL))


def correlation_direction(r: Column) -> Column:
    """Return the direction label for a correlation coefficient; zero is treated as negative."""
    return when(r > 0, POSITIVE).when(r <= 0, NEGATIVE)
