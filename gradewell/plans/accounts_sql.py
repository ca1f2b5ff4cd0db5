"""DuckDB reference queries for the client account jobs."""

from gradewell.plans.entities_sql import (
    CURRENT_ACCOUNTS,
    DISTINCT_SALES_LINES,
    STAFF_GRADES,
    distinct_concat_sql,
)
from gradewell.plans.features_sql import HOSPITAL_FEATURE_MASTER
from gradewell.plans.rfm_sql import RFM_SEGMENTS

CLIENT_MASTER = f"""
SELECT client_id, record_id, client_name, address, ykiho, staff_grade, updated_at, created_at, versions
FROM ({CURRENT_ACCOUNTS})
JOIN (SELECT client_id, min(updated_at) AS created_at, count(*) AS versions FROM client_accounts GROUP BY ALL)
    USING (client_id)
"""

CLIENT_GRADE_HISTORY = """
WITH versions AS (
    SELECT * FROM client_accounts QUALIFY record_id = max(record_id) OVER (PARTITION BY client_id, updated_at)
), starts AS (
    SELECT * FROM versions WINDOW account AS (PARTITION BY client_id ORDER BY updated_at)
    QUALIFY row_number() OVER account = 1 OR lag(staff_grade) OVER account IS DISTINCT FROM staff_grade
         OR lag(ykiho) OVER account IS DISTINCT FROM ykiho
), ended AS (
    SELECT client_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY client_id ORDER BY updated_at)
           AS valid_to,
           staff_grade, ykiho
    FROM starts
)
SELECT *, valid_to IS NULL AS is_current FROM ended
"""

REVENUE_BY_GRADE_AT_SALE = f"""
SELECT date_trunc('month', sales_date)::DATE AS sales_month, staff_grade, count(*) AS line_count,
       count(DISTINCT line.ykiho) AS buyers, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM ({DISTINCT_SALES_LINES} WHERE sales_date IS NOT NULL) line
ASOF LEFT JOIN (
    SELECT * FROM client_accounts QUALIFY record_id = max(record_id) OVER (PARTITION BY ykiho, updated_at)
) record ON line.ykiho = record.ykiho AND sales_date >= updated_at
GROUP BY ALL
"""

CLIENT_PROFILE = f"""
SELECT ykiho, recency, frequency, monetary, rfm_score, segment, staff_grade, hospital_name, class_name, area,
       has_dialysis_machine, total_doctors, total_equip_count, vip_beds, coalesce(units, 0) AS installed_units,
       installed_categories
FROM ({RFM_SEGMENTS})
LEFT JOIN ({STAFF_GRADES}) USING (ykiho)
LEFT JOIN ({HOSPITAL_FEATURE_MASTER}) USING (ykiho)
LEFT JOIN (SELECT ykiho, count(*) AS units, {distinct_concat_sql("category")} AS installed_categories
           FROM client_equipment GROUP BY ykiho) USING (ykiho)
"""

CLIENT_GRADE_REVIEW = f"""
SELECT client_id, ykiho, staff_grade, rfm_score,
       CASE WHEN rfm_score >= 13 THEN 'A' WHEN rfm_score >= 9 THEN 'B' WHEN rfm_score >= 5 THEN 'C'
            WHEN rfm_score < 5 THEN 'D' END AS computed_grade,
       CASE WHEN computed_grade IS NULL OR (staff_grade IN ('A', 'B', 'C', 'D')) IS NOT TRUE THEN 'unrated'
            WHEN computed_grade < staff_grade THEN 'raise' WHEN computed_grade > staff_grade THEN 'lower'
            ELSE 'keep' END AS verdict
FROM ({CURRENT_ACCOUNTS}) LEFT JOIN ({RFM_SEGMENTS}) USING (ykiho)
"""

BLENDED_CLIENT_GRADES = f"""
WITH sizes AS (
    SELECT *, rank() OVER (PARTITION BY measure ORDER BY size) - 1 AS smaller,
           count(*) OVER (PARTITION BY measure) - 1 AS last
    FROM (UNPIVOT ({HOSPITAL_FEATURE_MASTER}) ON total_doctors, total_equip_count, vip_beds
        INTO NAME measure VALUE size)
), capacity AS (
    SELECT ykiho, least(3 * avg(1 + len([k FOR k IN [1, 2, 3, 4] IF k * last // 5 < smaller]))
                        + if(has_dialysis_machine = 'Y', 2, 0), 15) AS capacity_points
    FROM sizes GROUP BY ykiho, has_dialysis_machine
), blended AS (
    SELECT client_id, ykiho, staff_grade,
           CASE staff_grade WHEN 'A' THEN 14 WHEN 'B' THEN 10.5 WHEN 'C' THEN 6.5 WHEN 'D' THEN 3.5 END::DOUBLE
               AS staff_points,
           rfm_score, capacity_points,
           round(list_avg([staff_points, staff_points, rfm_score, rfm_score, capacity_points]), 6) AS blended_points
    FROM ({CLIENT_GRADE_REVIEW}) LEFT JOIN capacity USING (ykiho)
), proposed AS (
    SELECT *, CASE WHEN blended_points >= 12.5 THEN 'A' WHEN blended_points >= 8.5 THEN 'B'
                   WHEN blended_points >= 4.5 THEN 'C' WHEN blended_points < 4.5 THEN 'D' END AS proposal
    FROM blended
)
SELECT * EXCLUDE (proposal),
       CASE WHEN staff_grade = '보류' THEN staff_grade WHEN staff_points IS NULL THEN proposal
            ELSE chr(ascii(staff_grade) + sign(ascii(proposal) - ascii(staff_grade))) END AS blended_grade
FROM proposed
"""
