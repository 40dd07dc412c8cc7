WITH markets AS (
    SELECT region, year, sum(n)::BIGINT AS cases, sum(spent) AS all_spent, sum(n * n) AS squares,
           list({'name': facility_name, 'n': n, 'spent': spent} ORDER BY n DESC, facility_name) AS f
    FROM facility_years
    GROUP BY region, year
)
SELECT region, year AS discharge_year, len(f) AS facilities, cases AS encounters,
       10000 * squares / (cases * cases) AS concentration_index,
       f[1].name AS leader_name, 100 * f[1].n / cases AS leader_share_pct,
       f[1].n / f[2].n AS leader_to_second,
       f[1].spent / f[1].n / (nullif(all_spent - f[1].spent, 0) / (cases - f[1].n))
           AS leader_cost_ratio
FROM markets
