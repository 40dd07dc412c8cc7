SELECT age_label AS age_group, gender, count(*) AS total_cases,
       round(10000 * count(*) / (SELECT count(*) FROM kept_discharges)) / 100 AS pct_of_total,
       round(10 * sum(stay) / count(stay)) / 10 AS avg_los,
       round(10000 * count(*) FILTER (contains(lower(patient_disposition), 'expired')) / count(*))
           / 100 AS mortality_rate_pct,
       round(10000 * count(*) FILTER (contains(lower(patient_disposition), 'home')) / count(*))
           / 100 AS home_discharge_pct
FROM kept_discharges
GROUP BY age_label, gender
