"""Hospital features in DuckDB SQL."""

from gradewell.plans.entities_sql import REGISTERED_HOSPITALS

DIALYSIS_FLAG = "if(count(*) FILTER (equip_name LIKE '%인공신장기%') > 0, 'Y', 'N') AS has_dialysis_machine"

SPECIALIST_COUNTS = ", ".join(
    f"if(count(specialists) > 0, coalesce(sum(specialists) FILTER (dept_name = '{department}'), 0), NULL)"
    f"::BIGINT AS {name}"
    for name, department in (
        ("cnt_family_med", "가정의학과"),
        ("cnt_internal_med", "내과"),
        ("cnt_urology", "비뇨의학과"),
    )
)

HOSPITAL_FEATURE_MASTER = f"""
SELECT ykiho, hospital_name, class_name, area, has_dialysis_machine, total_doctors, total_equip_count,
       cnt_family_med, cnt_internal_med, cnt_urology, vip_beds, operating_rooms
FROM ({REGISTERED_HOSPITALS})
LEFT JOIN (SELECT ykiho, sum(doctors)::BIGINT AS total_doctors, {SPECIALIST_COUNTS}
           FROM (SELECT DISTINCT * FROM hospital_departments) GROUP BY ykiho) USING (ykiho)
LEFT JOIN (SELECT ykiho, sum(units)::BIGINT AS total_equip_count, {DIALYSIS_FLAG}
           FROM (SELECT DISTINCT * FROM hospital_equipment) GROUP BY ykiho) USING (ykiho)
LEFT JOIN (SELECT ykiho, max(vip_beds) AS vip_beds, max(operating_rooms) AS operating_rooms
           FROM hospital_facilities GROUP BY ykiho) USING (ykiho)
"""
