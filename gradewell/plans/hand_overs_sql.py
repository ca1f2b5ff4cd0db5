"""The bundle's client grades in DuckDB SQL."""

from gradewell.plans.marts_sql import HOSPITAL_FEATURE_MART
from gradewell.plans.rfm_sql import RFM_SEGMENTS

BUNDLE_CLIENT_GRADES = f"""
SELECT clients.*, count(mart.ykiho) AS feature_rows, max(has_dialysis_machine) AS has_dialysis_machine,
       max(total_equip_count) AS total_equip_count, max(cnt_family_med) AS cnt_family_med,
       max(cnt_internal_med) AS cnt_internal_med, max(cnt_urology) AS cnt_urology,
       max(vip_beds) AS vip_beds, max(operating_rooms) AS operating_rooms
FROM ({RFM_SEGMENTS}) AS clients LEFT JOIN ({HOSPITAL_FEATURE_MART}) AS mart ON clients.ykiho = mart.ykiho
GROUP BY ALL
"""
