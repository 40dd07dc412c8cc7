SELECT grouping(region, year, payer_category, severity_label)::INTEGER AS rolled_up,
       region, year AS discharge_year, payer_category, severity_label,
       count(*) AS encounters, count(DISTINCT facility_name) AS facilities,
       sum(cost) AS total_costs, avg(stay) AS avg_los, sum(died)::BIGINT AS deaths
FROM kept_discharges
GROUP BY CUBE (region, year, payer_category, severity_label)
HAVING count(*) > 0
