SELECT facility_name, year AS discharge_year, payer_category, count(*) AS encounters,
       sum(cost) AS total_costs, coalesce(sum(stay), 0)::BIGINT AS total_days,
       sum(died)::BIGINT AS deaths
FROM corrected_encounters
GROUP BY facility_name, year, payer_category
