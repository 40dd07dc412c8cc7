WITH cents AS (
    SELECT (total_charges * 100)::BIGINT AS billed, (total_costs * 100)::BIGINT AS spent,
           (cost_per_day * 100)::BIGINT AS daily
    FROM resolved_fact
)
SELECT count(*) AS total_rows,
       min(billed) / 100 AS min_charges, max(billed) / 100 AS max_charges,
       round(sum(billed) / count(billed)) / 100 AS avg_charges,
       min(spent) / 100 AS min_costs, max(spent) / 100 AS max_costs,
       round(sum(spent) / count(spent)) / 100 AS avg_costs,
       min(daily) / 100 AS min_cost_per_day, max(daily) / 100 AS max_cost_per_day,
       round(sum(daily) / count(daily)) / 100 AS avg_cost_per_day
FROM cents
