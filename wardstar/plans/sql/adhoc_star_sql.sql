SELECT region, age_label AS age_group, severity_label, payer_category, count(*) AS encounters,
       count(*) FILTER (is_emergency) AS emergencies, sum(cost) AS total_costs
FROM kept_discharges
GROUP BY region, age_label, severity_label, payer_category
