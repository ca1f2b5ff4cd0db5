"""Sales targeting queries in DuckDB SQL."""

from gradewell.plans.entities_sql import REGISTERED_HOSPITALS
from gradewell.plans.features_sql import HOSPITAL_FEATURE_MASTER
from gradewell.plans.rfm_sql import CLIENT_METRICS, RFM_SEGMENTS

_MEDIAN_SPEND = "median(monetary::DECIMAL(30, 3))"
_MARKET = f"SELECT h.*, monetary FROM ({HOSPITAL_FEATURE_MASTER}) h LEFT JOIN ({CLIENT_METRICS}) USING (ykiho)"
_MEASURES = "total_doctors total_equip_count cnt_family_med cnt_internal_med cnt_urology vip_beds operating_rooms"
_DISTANCE = " + ".join(
    f"abs(coalesce(prospect.{name}, 0) - coalesce(buyer.{name}, 0))"
    for name in _MEASURES.split()
)

CHURN_RISK_CLIENTS = f"""
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY ykiho ORDER BY day) AS gap
    FROM (SELECT DISTINCT ykiho, sales_date::DATE AS day FROM sales_transactions
        WHERE sales_date < TIMESTAMP '2025-06-30')
), rhythm AS (
    SELECT ykiho, count(*) AS days, (DATE '2025-06-30' - max(day))::INT AS days_silent,
           if(count(*) >= 3, median(gap), NULL) AS usual_gap
    FROM gaps GROUP BY ykiho
)
SELECT ykiho, segment, monetary, coalesce(days, 0) AS purchase_days, days_silent, usual_gap,
       (days_silent > 30 AND days_silent > 3 * usual_gap) IS TRUE AS overdue
FROM ({RFM_SEGMENTS}) LEFT JOIN rhythm USING (ykiho)
WHERE overdue OR segment = 'Risk (이탈위험)'
"""

CLIENT_COHORT_RETENTION = """
WITH clients AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT ykiho, date_trunc('month', min(sales_date))::DATE AS cohort_month FROM sales_transactions GROUP BY ALL)
    WHERE ykiho IS NOT NULL
), bought AS (
    SELECT cohort_month, date_diff('month', cohort_month, sales_date) AS months_since,
           count(DISTINCT ykiho) AS buyers, sum(amount) AS revenue
    FROM sales_transactions JOIN clients USING (ykiho) WHERE sales_date IS NOT NULL
    GROUP BY 1, 2
), calendar AS (
    SELECT cohort_month, cohort_size, unnest(generate_series(0, date_diff('month', cohort_month, last))) AS months_since
    FROM (SELECT DISTINCT cohort_month, cohort_size FROM clients),
         (SELECT max(sales_date) AS last FROM sales_transactions WHERE ykiho IS NOT NULL)
)
SELECT cohort_month, months_since::INT AS months_since, coalesce(buyers, 0) AS buyers,
       coalesce(revenue, 0)::DECIMAL(38, 2) AS revenue, coalesce(buyers, 0) / cohort_size AS retention
FROM calendar LEFT JOIN bought USING (cohort_month, months_since)
"""

GROWTH_POTENTIAL_CLIENTS = f"""
WITH clients AS (
    SELECT ykiho, class_name, has_dialysis_machine IS NOT DISTINCT FROM 'Y' AS has_dialysis, segment, monetary
    FROM ({RFM_SEGMENTS}) JOIN ({HOSPITAL_FEATURE_MASTER}) USING (ykiho)
)
SELECT clients.*, peer_count, middle::DOUBLE AS peer_median, (middle - monetary)::DOUBLE AS shortfall
FROM clients
JOIN (SELECT class_name, has_dialysis, count(*) AS peer_count, {_MEDIAN_SPEND} AS middle FROM clients GROUP BY ALL)
     USING (class_name, has_dialysis)
WHERE peer_count >= 5 AND 2 * monetary < middle
"""

PROSPECT_HOSPITALS = f"""
WITH market AS ({_MARKET})
SELECT area,
       (row_number() OVER (PARTITION BY area ORDER BY middle DESC NULLS LAST, total_doctors DESC NULLS LAST,
       ykiho))::INT
           AS prospect_rank,
       ykiho, hospital_name, total_doctors, middle::DOUBLE AS peer_revenue
FROM market ANTI JOIN client_accounts USING (ykiho)
LEFT JOIN (SELECT class_name, has_dialysis_machine, {_MEDIAN_SPEND} AS middle FROM market GROUP BY ALL) peers
       ON market.class_name IS NOT DISTINCT FROM peers.class_name
      AND market.has_dialysis_machine IS NOT DISTINCT FROM peers.has_dialysis_machine
WHERE monetary IS NULL AND area IS NOT NULL
QUALIFY prospect_rank <= 10
"""

LOOKALIKE_CLIENTS = f"""
WITH market AS ({_MARKET})
SELECT prospect.ykiho, (row_number() OVER (PARTITION BY prospect.ykiho ORDER BY {_DISTANCE}, buyer.ykiho))::INT
       AS neighbour_rank,
       buyer.ykiho AS buyer_ykiho, {_DISTANCE} AS distance, buyer.monetary AS buyer_revenue
FROM market prospect JOIN market buyer USING (class_name)
WHERE prospect.monetary IS NULL AND buyer.monetary IS NOT NULL
QUALIFY neighbour_rank <= 5
"""

AREA_MARKET_PENETRATION = f"""
SELECT area, class_name, count(*) AS hospitals, count(frequency) AS buyers,
       count(*) FILTER (segment = 'VIP (최우수)') AS vip_buyers, count(*) FILTER (segment = 'Risk (이탈위험)') AS risk_buyers,
       coalesce(sum(monetary), 0)::DECIMAL(38, 2) AS revenue, count(frequency) / count(*) AS penetration
FROM ({REGISTERED_HOSPITALS}) LEFT JOIN ({RFM_SEGMENTS}) USING (ykiho)
GROUP BY ALL
"""
