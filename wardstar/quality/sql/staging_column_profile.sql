WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM discharges UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_rows,
       coalesce(max(n) FILTER (value = ''), 0) AS empty_rows,
       count(value) AS distinct_values,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows
FROM counted
GROUP BY column_name
