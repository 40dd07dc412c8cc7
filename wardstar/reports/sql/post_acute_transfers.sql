SELECT facility_name, count(*) AS total_cases,
       round(1000 * sum(transferred) / count(*)) / 10 AS snf_transfer_pct,
       round(10 * sum(stay) / count(stay)) / 10 AS avg_los
FROM kept_discharges
GROUP BY ALL
HAVING total_cases >= 500
ORDER BY snf_transfer_pct DESC, facility_name
LIMIT 15
