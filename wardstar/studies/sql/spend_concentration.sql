WITH ranked AS (
    SELECT cost, count(*) OVER so_far AS cases, sum(cost) OVER so_far AS spent,
           count(*) OVER () AS n, sum(cost) OVER () AS all_spent
    FROM kept_discharges
    WINDOW so_far AS (ORDER BY cost DESC, record_id)
)
SELECT top_pct::INTEGER AS top_pct, cases AS total_cases, spent AS total_costs, cost AS lowest_cost,
       100 * spent::DOUBLE / nullif(all_spent, 0)::DOUBLE AS spend_share_pct
FROM ranked
JOIN range(1, 101) steps(top_pct) ON cases = ceil(n * top_pct / 100)
