WITH risks AS (
    SELECT facility_name, died, transferred,
           avg(died) OVER stratum AS death_rate, avg(transferred) OVER stratum AS transfer_rate
    FROM kept_discharges
    WINDOW stratum AS (PARTITION BY apr_drg_code, apr_severity_of_illness_code, age_label)
)
SELECT facility_name, count(*) AS total_cases,
       sum(died)::BIGINT AS deaths, fsum(death_rate) AS expected_deaths,
       deaths / nullif(expected_deaths, 0) AS death_ratio,
       sum(transferred)::BIGINT AS transfers, fsum(transfer_rate) AS expected_transfers,
       transfers / nullif(expected_transfers, 0) AS transfer_ratio
FROM risks
GROUP BY facility_name
HAVING total_cases >= 100
