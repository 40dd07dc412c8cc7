SELECT type_of_admission, count(*) AS total_cases,
       round(1000 * count(*) / (SELECT count(*) FROM kept_discharges)) / 10 AS pct_of_admissions,
       round(sum(cents) / count(*)) / 100 AS avg_cost,
       round(1000 * sum(went_home) / count(*)) / 10 AS home_discharge_rate_pct
FROM kept_discharges
GROUP BY type_of_admission
