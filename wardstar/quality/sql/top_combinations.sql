SELECT facility_name, age_label AS age_group, diagnosis AS apr_drg_description,
       count(*) AS encounter_count, round(sum(cents) / count(*)) / 100 AS avg_cost
FROM kept_discharges
GROUP BY facility_name, age_label, diagnosis
ORDER BY count(*) DESC, facility_name, age_label, diagnosis
LIMIT 5
