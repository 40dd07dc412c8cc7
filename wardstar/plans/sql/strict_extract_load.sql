WITH line_counts AS (
    SELECT extract_id, count(*) AS lines, count(*) FILTER (NOT well_formed) AS malformed
    FROM parsed_lines
    GROUP BY ALL
), row_faults AS (
    SELECT extract_id, count(*) FILTER (bad_amount) AS amounts,
           count(*) FILTER (kept AND bad_integer) AS integers, count(*) FILTER (kept) AS cases
    FROM typed_records
    GROUP BY ALL
), clashes AS (
    SELECT extract_id, count(*) AS shared
    FROM (SELECT extract_id FROM dimension_members
          GROUP BY origin, extract_id, table_name, business_key HAVING count(*) > 1)
    GROUP BY ALL
)
SELECT extract_id, coalesce(lines, 0) AS data_lines, coalesce(malformed, 0) AS malformed_lines,
       coalesce(amounts, 0) AS bad_amount_rows, coalesce(integers, 0) AS bad_integer_rows,
       coalesce(shared, 0) AS clashing_keys,
       malformed_lines + bad_amount_rows + bad_integer_rows + clashing_keys = 0 AS accepted,
       CASE WHEN accepted THEN coalesce(cases, 0) END AS fact_rows,
       accepted AND row_number() OVER (ORDER BY accepted DESC, received_at DESC, extract_id DESC) = 1
           AS is_live
FROM extract_files
LEFT JOIN line_counts USING (extract_id)
LEFT JOIN row_faults USING (extract_id)
LEFT JOIN clashes USING (extract_id)
