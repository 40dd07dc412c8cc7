SELECT unnest(['Staging Table', 'Fact Table']) AS table_name,
       unnest([count(*), count(*) FILTER (kept)]) AS total_rows
FROM typed_discharges
