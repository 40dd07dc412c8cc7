WITH last_year AS (
    SELECT region, year::BIGINT + 1 AS year, count(*) AS n, sum(cents) AS spent, avg(cents) AS mean
    FROM kept_discharges
    GROUP BY ALL
), last_prices AS (
    SELECT region, year::BIGINT + 1 AS year, apr_drg_code, avg(cents) AS price
    FROM kept_discharges
    GROUP BY ALL
)
SELECT region, year::INTEGER AS discharge_year, (sum(cents) - spent) / 100 AS spend_change,
       (count(*) - n) * mean / 100 AS volume_effect,
       fsum(coalesce(price, mean) - mean) / 100 AS mix_effect,
       fsum(cents - coalesce(price, mean)) / 100 AS unit_cost_effect
FROM kept_discharges
JOIN last_year USING (region, year)
LEFT JOIN last_prices USING (region, year, apr_drg_code)
GROUP BY region, year, n, spent, mean
