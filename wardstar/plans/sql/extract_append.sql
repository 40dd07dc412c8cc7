SELECT year AS discharge_year, count(*) FILTER (origin = 'discharges') AS encounters_before,
       count(*) FILTER (files.received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00') AS first_run_added,
       count(*) FILTER (files.received_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00') AS second_run_added,
       sum(cost) AS total_costs
FROM typed_records
LEFT JOIN extract_files files USING (extract_id)
WHERE kept AND (origin = 'discharges' OR file_name IS NOT NULL)
GROUP BY year
