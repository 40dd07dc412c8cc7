WITH conditions AS (
    SELECT diagnosis, severity_label AS severity, count(*) AS total_cases,
           round(sum(cents) / count(*)) / 100 AS avg_cost,
           round(sum(cents) / 1000000) / 100 AS total_spend_millions
    FROM kept_discharges
    GROUP BY ALL
)
SELECT *,
       (SELECT 1 + count(*) FROM conditions
        WHERE total_spend_millions > own.total_spend_millions) AS financial_impact_rank,
       (SELECT 1 + count(*) FROM conditions WHERE total_cases > own.total_cases) AS volume_rank
FROM conditions own
ORDER BY total_spend_millions DESC, diagnosis, severity
LIMIT 20
