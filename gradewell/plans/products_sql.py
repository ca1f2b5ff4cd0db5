"""Product reports in DuckDB SQL."""

from gradewell.plans.entities_sql import DISTINCT_SALES_LINES
from gradewell.plans.marts_sql import PRODUCT_EQUIPMENT
from gradewell.plans.rfm_sql import RFM_SEGMENTS

SEGMENT_TOP_PRODUCTS = f"""
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, sku))::INT AS product_rank,
       sku, revenue, buyers, equipment_category
FROM (
    SELECT segment, sku, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue, count(DISTINCT ykiho) AS buyers
    FROM sales_transactions JOIN ({RFM_SEGMENTS}) USING (ykiho) WHERE sku IS NOT NULL AND segment IS NOT NULL
        GROUP BY ALL
) LEFT JOIN ({PRODUCT_EQUIPMENT}) USING (sku)
QUALIFY product_rank <= 10
"""

EQUIPMENT_CATEGORY_REVENUE = f"""
SELECT date_trunc('month', sales_date)::DATE AS sales_month, category, sum(amount)::DECIMAL(28, 2) AS full_revenue,
       fsum(amount::DOUBLE / coalesce(categories, 1)) AS shared_revenue, count(DISTINCT ykiho) AS buyers
FROM ({DISTINCT_SALES_LINES})
LEFT JOIN (
    SELECT sku, category, count(*) OVER (PARTITION BY sku) AS categories
    FROM sku_equipment_matching WHERE category IS NOT NULL GROUP BY sku, category
) USING (sku)
WHERE sales_date IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
"""

PRODUCT_MONTHLY_MARGIN = f"""
SELECT *, avg_purchase_price / nullif(lag(avg_purchase_price) OVER (PARTITION BY sku ORDER BY sales_month), 0)
       AS price_ratio
FROM (
    SELECT sku, date_trunc('month', sales_date)::DATE AS sales_month, sum(quantity)::BIGINT AS units,
           sum(amount)::DECIMAL(28, 2) AS revenue, (sum(amount) - sum(quantity * purchase_price))::DECIMAL(38, 2)
               AS margin,
           sum(purchase_price)::DOUBLE / count(*) AS avg_purchase_price
    FROM ({DISTINCT_SALES_LINES})
    WHERE COLUMNS(['sku', 'sales_date', 'quantity', 'amount', 'purchase_price']) IS NOT NULL
    GROUP BY ALL
)
"""

CONSUMABLE_CROSS_SELL_GAPS = """
WITH purchases AS (
    SELECT DISTINCT ykiho, sku, true AS bought FROM sales_transactions
    WHERE ykiho IS NOT NULL AND quantity > 0 AND sales_date >= TIMESTAMP '2024-06-30'
        AND sales_date < TIMESTAMP '2025-06-30'
), fits AS (
    SELECT equipment_sku, sku, count(DISTINCT ykiho) AS buyers
    FROM sku_equipment_matching LEFT JOIN purchases USING (sku) WHERE sku IS NOT NULL GROUP BY ALL
)
SELECT ykiho, equipment_sku, installed_units, count(*) AS fitting_products,
       first(sku ORDER BY buyers DESC, sku) AS suggested_sku, max(buyers) AS suggested_buyers
FROM (SELECT ykiho, equipment_sku, count(*) AS installed_units FROM client_equipment WHERE ykiho IS NOT NULL
    GROUP BY ALL)
JOIN fits USING (equipment_sku)
LEFT JOIN purchases USING (ykiho, sku)
GROUP BY ALL HAVING count(bought) = 0
"""

EXACT_ACTIVE_BUYERS = """
WITH buyers AS (
    SELECT DISTINCT category, date_trunc('month', sales_date)::DATE AS month, ykiho
    FROM sales_transactions JOIN sku_equipment_matching USING (sku)
    WHERE category IS NOT NULL AND sales_date IS NOT NULL AND ykiho IS NOT NULL
)
SELECT category, sales_month, count(*) FILTER (month = sales_month) AS month_buyers, count(DISTINCT ykiho)
       AS year_buyers
FROM (SELECT DISTINCT category, month AS sales_month FROM buyers) JOIN buyers USING (category)
WHERE month BETWEEN sales_month - INTERVAL 11 MONTH AND sales_month
GROUP BY ALL
"""
