SELECT facility_name, payer_category, count(*) AS total_cases,
       sum(charges)::DOUBLE / sum(cost)::DOUBLE AS markup,
       median((charges * 100)::BIGINT / cents) AS median_markup,
       count(*) FILTER (charges < cost) AS below_cost_cases
FROM kept_discharges
WHERE payer_category IS NOT NULL AND cost > 0
GROUP BY ALL
HAVING total_cases >= 100
