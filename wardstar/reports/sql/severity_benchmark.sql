SELECT severity_label, count(*) AS total_cases, round(sum(cents) / count(*)) / 100 AS avg_cost,
       round(10 * sum(stay) / count(stay)) / 10 AS avg_los,
       round(favg(cents / nullif(stay, 0))) / 100 AS avg_daily_intensity,
       round(1000 * count(*) FILTER (has_procedure) / count(*)) / 10 AS procedure_rate_pct
FROM kept_discharges
GROUP BY severity_label
