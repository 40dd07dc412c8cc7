WITH expectations AS (
    SELECT region, facility_name, cents, avg(cents) OVER () AS overall,
           avg(cents) OVER (PARTITION BY apr_drg_code, apr_severity_of_illness_code, year) AS expected
    FROM kept_discharges
)
SELECT region, facility_name, count(*) AS encounters, avg(cents) / 100 AS avg_cost,
       favg(expected) / 100 AS expected_cost,
       favg(expected) / nullif(max(overall), 0) AS case_mix_index,
       avg_cost / nullif(expected_cost, 0) AS cost_ratio
FROM expectations
GROUP BY region, facility_name
HAVING encounters >= 100
