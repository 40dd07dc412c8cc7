SELECT now.region, now.facility_name, now.year AS discharge_year, now.n AS encounters,
       now.mean AS avg_cost, now.place AS regional_rank,
       100 * (now.n - past.n) / past.n AS volume_growth_pct,
       100 * (now.mean - past.mean) / nullif(past.mean, 0) AS cost_growth_pct,
       past.place - now.place AS ranks_gained
FROM facility_years now
LEFT JOIN facility_years past ON past.region = now.region
    AND past.facility_name = now.facility_name AND past.year::BIGINT + 1 = now.year
