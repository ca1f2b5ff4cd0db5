"""DuckDB reference queries for the expected output of the sales streams."""

from gradewell.plans.entities_sql import DISTINCT_SALES_LINES, REGISTERED_HOSPITALS
from gradewell.plans.rfm_sql import CLIENT_METRICS

RFM_METRICS = f"SELECT * EXCLUDE (cohort) FROM ({CLIENT_METRICS})"

DAILY_SALES = f"""
SELECT sales_date::DATE AS sales_day, class_name, count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(28, 2)
       AS revenue,
       count(*) FILTER (booked_at > sales_date + INTERVAL 168 HOUR) AS late_lines
FROM ({DISTINCT_SALES_LINES}) LEFT JOIN ({REGISTERED_HOSPITALS}) USING (ykiho)
GROUP BY ALL
"""
