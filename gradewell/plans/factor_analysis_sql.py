"""Descriptive statistics in DuckDB SQL. Hypothesis tests are omitted because DuckDB lacks distribution functions."""

from gradewell.plans.entities_sql import STAFF_GRADES
from gradewell.plans.rfm_sql import RFM_SEGMENTS

GRADE_SEGMENT_CROSSTAB = f"""
WITH clients AS (
    SELECT staff_grade, segment FROM ({RFM_SEGMENTS}) JOIN ({STAFF_GRADES}) USING (ykiho)
    WHERE staff_grade IS NOT NULL AND segment IS NOT NULL
), grid AS (
    SELECT staff_grade, count(*) AS grade_total, unnest((SELECT list(DISTINCT segment) FROM clients)) AS segment
    FROM clients GROUP BY staff_grade
)
SELECT staff_grade, segment, coalesce(cell, 0) AS observed,
       grade_total * segment_total / (SELECT count(*) FROM clients) AS expected, observed / grade_total AS grade_share
FROM grid
JOIN (SELECT segment, count(*) AS segment_total FROM clients GROUP BY ALL) USING (segment)
LEFT JOIN (SELECT staff_grade, segment, count(*) AS cell FROM clients GROUP BY ALL) USING (staff_grade, segment)
"""


def _build_box_plot_sql(source: str, group_col: str, amount_col: str) -> str:
    return f"""
    WITH observed AS (
        SELECT {group_col}, ({amount_col}::DECIMAL(28, 2) * 100)::DOUBLE AS cents FROM {source} WHERE {amount_col} IS NOT NULL
    ), boxed AS (
        SELECT *, cents BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
        FROM observed
        JOIN (SELECT {group_col}, quantile_cont(cents, [0.25, 0.5, 0.75]) AS q FROM observed GROUP BY ALL) USING ({group_col})
    )
    SELECT {group_col}, count(*) AS n, q[1] / 100 AS q1, q[2] / 100 AS q2, q[3] / 100 AS q3,
           least(min(cents) FILTER (inside), q[1]) / 100 AS whisker_low,
           greatest(max(cents) FILTER (inside), q[3]) / 100 AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM boxed GROUP BY {group_col}, q
    """


AMOUNT_BOX_SUMMARY = _build_box_plot_sql(
    f"sales_transactions JOIN ({RFM_SEGMENTS}) USING (ykiho)", "segment", "amount"
)

REVENUE_BOX_BY_GRADE = _build_box_plot_sql(
    f"({RFM_SEGMENTS}) JOIN ({STAFF_GRADES}) USING (ykiho)", "staff_grade", "monetary"
)
