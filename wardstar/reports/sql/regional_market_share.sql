SELECT region, facility_name, n AS hospital_volume,
       round(10000 * n / sum(n) OVER (PARTITION BY region)) / 100 AS market_share_pct,
       place AS regional_rank
FROM regional_facilities
QUALIFY place <= 10
