SELECT diagnosis, severity_label, count(*) AS total_cases,
       round(10000 * sum(died) / count(*)) / 100 AS mortality_rate_pct,
       round(sum(cents) / count(*)) / 100 AS avg_cost_per_case
FROM kept_discharges
GROUP BY ALL
HAVING total_cases >= 100
ORDER BY mortality_rate_pct DESC, diagnosis, severity_label
LIMIT 15
