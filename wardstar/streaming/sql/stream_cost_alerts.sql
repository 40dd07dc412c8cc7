WITH limits AS (
    SELECT apr_drg_code, list(cost ORDER BY cost)[ceil(99 * count(*) / 100)::BIGINT] AS cost_limit
    FROM kept_discharges
    GROUP BY apr_drg_code
    HAVING count(*) >= 100
)
SELECT change_id, record_id, facility_name, apr_drg_code, cost AS total_costs, cost_limit
FROM typed_changes
JOIN limits USING (apr_drg_code)
WHERE kept AND cost > cost_limit
