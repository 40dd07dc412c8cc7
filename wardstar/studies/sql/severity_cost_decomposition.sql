WITH sides AS (
    SELECT apr_drg_code, severity_label, count(*) AS n, avg(cents) AS mean_cost,
           avg(stay) AS mean_stay, sum(cents) / sum(stay) AS daily
    FROM kept_discharges
    WHERE stay > 0
    GROUP BY GROUPING SETS ((apr_drg_code, severity_label), (severity_label))
)
SELECT high.apr_drg_code, high.n AS high_cases, low.n AS low_cases,
       high.mean_cost / nullif(low.mean_cost, 0) AS cost_ratio,
       high.mean_stay / low.mean_stay AS stay_ratio,
       high.daily / nullif(low.daily, 0) AS daily_cost_ratio
FROM sides high
JOIN sides low ON high.apr_drg_code IS NOT DISTINCT FROM low.apr_drg_code
WHERE high.severity_label = 'High Severity' AND low.severity_label = 'Low-Moderate Severity'
