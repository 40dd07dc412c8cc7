SELECT facility_name, count(*) AS total_cases,
       round(10000 * sum(died) / count(*)) / 100 AS mortality_rate_pct,
       round(10000 * sum(went_home) / count(*)) / 100 AS home_discharge_rate_pct,
       round(1000 * sum(transferred) / count(*)) / 10 AS snf_transfer_pct,
       round(10 * sum(stay) / count(stay)) / 10 AS avg_los
FROM corrected_encounters
GROUP BY facility_name
