WITH line_counts AS (
    SELECT extract_id, count(*) FILTER (well_formed) AS staged_rows,
           count(*) FILTER (NOT well_formed) AS malformed_lines
    FROM parsed_lines
    GROUP BY ALL
), cases AS (
    SELECT extract_id, count(*) AS n, sum(cost) AS spent FROM typed_records WHERE kept GROUP BY ALL
)
SELECT extract_id, file_name, staged_rows, malformed_lines, coalesce(n, 0) AS encounters,
       spent AS total_costs
FROM line_counts
LEFT JOIN cases USING (extract_id)
LEFT JOIN extract_files USING (extract_id)
