WITH kinds AS (
    SELECT if(has_procedure, 'Surgical', 'Medical') AS case_type, count(*) AS n,
           round(sum(cents) / count(*)) AS mean_cents, 10 * sum(stay) / count(stay) AS mean_tenths,
           sum(went_home) AS home
    FROM kept_discharges
    GROUP BY ALL
)
SELECT case_type, n AS total_cases, mean_cents / 100 AS avg_cost, round(mean_tenths) / 10 AS avg_los,
       round(10000 * home / n) / 100 AS home_discharge_rate,
       coalesce(mean_cents - (SELECT mean_cents FROM kinds WHERE case_type = 'Medical'), 0) / 100
           AS surgical_cost_premium
FROM kinds
