SELECT region, facility_name, n AS encounters, round(mean_cents) / 100 AS avg_cost,
       CASE WHEN mean_cents >= quantile_cont(mean_cents, 0.75) OVER peers THEN 'High Cost'
            WHEN mean_cents <= quantile_cont(mean_cents, 0.25) OVER peers THEN 'Low Cost'
            ELSE 'Mid Cost' END AS cost_position
FROM regional_facilities
WINDOW peers AS (PARTITION BY region)
