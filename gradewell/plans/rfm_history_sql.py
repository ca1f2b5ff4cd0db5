"""Client grades over time in DuckDB SQL."""

from gradewell.plans.rfm_sql import RFM_SEGMENTS, build_metrics_sql, build_scores_sql

_SALES_PER_SNAPSHOT = """(
    SELECT * FROM sales_transactions
    JOIN generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) months(start)
        ON sales_date < start
)"""

RFM_MONTHLY_SNAPSHOTS = f"""
SELECT cohort AS snapshot_date, ykiho, recency, frequency, monetary, rfm_score, segment
FROM ({build_scores_sql(build_metrics_sql(_SALES_PER_SNAPSHOT, "start", "start::DATE"))})
"""

SEGMENT_MIGRATION = f"""
WITH snapshots AS ({RFM_MONTHLY_SNAPSHOTS})
SELECT later.snapshot_date, earlier.segment AS from_segment, later.segment AS to_segment, count(*) AS client_count,
       count(*) / sum(count(*)) OVER (PARTITION BY later.snapshot_date, earlier.segment) AS from_share
FROM snapshots later
LEFT JOIN snapshots earlier ON earlier.ykiho = later.ykiho
    AND earlier.snapshot_date = later.snapshot_date - INTERVAL 1 MONTH
WHERE later.snapshot_date > DATE '2024-08-01'
GROUP BY 1, 2, 3
"""

_BOOKED_BEFORE_LAST_BATCH = (
    "(SELECT * FROM sales_transactions WHERE booked_at < TIMESTAMP '2025-04-01')"
)

RFM_INCREMENTAL_REFRESH = f"""
SELECT ykiho, latest.recency, latest.frequency, latest.monetary, latest.rfm_score, latest.segment,
       earlier.segment AS previous_segment
FROM ({RFM_SEGMENTS}) latest LEFT JOIN ({build_scores_sql(build_metrics_sql(_BOOKED_BEFORE_LAST_BATCH))}) earlier USING (ykiho)
"""
