"""Client grades in DuckDB SQL."""

from gradewell.plans.entities_sql import REGISTERED_HOSPITALS


def build_metrics_sql(
    sales: str, as_of: str = "TIMESTAMP '2025-06-30'", cohort: str = "0"
) -> str:
    return f"""
    SELECT {cohort} AS cohort, ykiho, max(sales_date) AS last_sale,
           floor(min(epoch_us({as_of}) - epoch_us(sales_date)) / 86400e6)::BIGINT AS recency,
           count(order_id) AS frequency, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS monetary
    FROM {sales} WHERE ykiho IS NOT NULL GROUP BY ALL
    """


def _edges(metrics: str) -> str:
    """Build the query for the six interpolated quintile edges per cohort and metric, as exact decimals."""
    return f"""
    WITH sorted AS (
        SELECT cohort, metric, list(value ORDER BY value) AS v, count(*) - 1 AS last
        FROM (SELECT cohort, unnest(['recency', 'frequency', 'monetary']) AS metric,
                     unnest([recency, frequency, monetary]::DECIMAL(28, 2)[]) AS value FROM {metrics})
        WHERE value IS NOT NULL GROUP BY ALL
    )
    SELECT cohort, metric, k,
           v[k * last // 5 + 1] + (k * last % 5)::TINYINT * 0.2 * (v[(k * last + 4) // 5 + 1] - v[k * last // 5 + 1])
               AS edge
    FROM (SELECT *, unnest(range(6)) AS k FROM sorted)
    """


def build_scores_sql(metrics_sql: str) -> str:
    return f"""
    WITH metrics AS ({metrics_sql}),
    binned AS (
        SELECT m.*,
               CASE WHEN recency IS NOT NULL THEN 5 - count(*) FILTER (metric = 'recency' AND edge < recency) END::INT
                   AS r_score,
               (1 + count(*) FILTER (metric = 'frequency' AND edge < frequency))::INT AS f_score,
               (1 + count(*) FILTER (metric = 'monetary' AND edge < monetary))::INT AS m_score
        FROM metrics m JOIN ({_edges("metrics")}) e ON m.cohort IS NOT DISTINCT FROM e.cohort AND k BETWEEN 1 AND 4
        GROUP BY m.cohort, ykiho, last_sale, recency, frequency, monetary
    )
    SELECT *, r_score + f_score + m_score AS rfm_score,
           CASE WHEN rfm_score >= 13 THEN 'VIP (최우수)' WHEN rfm_score >= 9 THEN 'Loyal (우수)'
                WHEN rfm_score >= 5 THEN 'Potential (잠재)' WHEN rfm_score < 5 THEN 'Risk (이탈위험)' END AS segment
    FROM binned
    """


CLIENT_METRICS = build_metrics_sql("sales_transactions")

RFM_SEGMENTS = (
    f"SELECT * EXCLUDE (cohort, last_sale) FROM ({build_scores_sql(CLIENT_METRICS)})"
)

SEGMENT_DISTRIBUTION = f"""
SELECT segment, chart_order, count(ykiho) AS client_count,
       count(ykiho) / nullif(sum(count(ykiho)) OVER (), 0) AS client_share,
       coalesce(sum(monetary), 0)::DECIMAL(38, 2) AS revenue,
       (row_number() OVER (ORDER BY count(ykiho) DESC, chart_order))::INT AS count_rank
FROM (VALUES ('VIP (최우수)', 1), ('Loyal (우수)', 2), ('Potential (잠재)', 3), ('Risk (이탈위험)', 4)) chart(segment, chart_order)
LEFT JOIN ({RFM_SEGMENTS}) USING (segment)
GROUP BY segment, chart_order
"""

RFM_QUANTILE_EDGES = f"""
WITH metrics AS ({CLIENT_METRICS}),
ranges AS (
    SELECT metric, k::INT AS bin, lag(edge) OVER (PARTITION BY metric ORDER BY k) AS low, edge AS high
    FROM ({_edges("metrics")}) QUALIFY k > 0
)
SELECT metric, bin, low::DOUBLE AS lower_edge, high::DOUBLE AS upper_edge, if(metric = 'recency', 6 - bin, bin)
       AS score,
       (SELECT count(*) FROM (
            SELECT CASE metric WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency ELSE monetary END AS value
                   FROM metrics
        ) WHERE value <= high AND (value > low OR bin = 1)) AS client_count,
       low = high AS collapsed
FROM ranges
"""

_METRICS_BY_CLASS = f"""
SELECT m.* REPLACE (h.class_name AS cohort) FROM ({CLIENT_METRICS}) m LEFT JOIN ({REGISTERED_HOSPITALS}) h USING (ykiho)
"""

RFM_WITHIN_HOSPITAL_CLASS = f"""
SELECT ykiho, c.cohort AS class_name, c.r_score, c.f_score, c.m_score, c.rfm_score, c.segment, o.segment
       AS overall_segment
FROM ({build_scores_sql(_METRICS_BY_CLASS)}) c JOIN ({RFM_SEGMENTS}) o USING (ykiho)
"""
