SELECT payer_category, count(*) AS total_encounters,
       round(10000 * count(*) / (SELECT count(payer_category) FROM kept_discharges)) / 100
           AS market_share_pct,
       round(sum(cents) / count(*)) / 100 AS avg_unit_cost,
       round(sum(cents) / 1000000) / 100 AS total_spend_millions
FROM kept_discharges
WHERE payer_category IS NOT NULL
GROUP BY payer_category
