WITH fences AS (
    SELECT apr_drg_code, severity_label,
           2.5 * quantile_cont(cents, 0.75) - 1.5 * quantile_cont(cents, 0.25) AS fence
    FROM kept_discharges
    GROUP BY ALL
    HAVING count(*) >= 100
)
SELECT record_id, facility_name, apr_drg_code, severity_label, cost AS total_costs,
       fence / 100 AS cost_limit
FROM kept_discharges
JOIN fences USING (apr_drg_code, severity_label)
WHERE cents > fence
