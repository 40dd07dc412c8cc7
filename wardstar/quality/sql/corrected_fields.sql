WITH versions AS (
    SELECT *, permanent_facility_id AS facility
    FROM (
        SELECT * FROM discharges
        UNION ALL BY NAME
        SELECT DISTINCT * EXCLUDE (change_type, received_at)
        FROM discharge_changes
        WHERE change_type <> 'void'
    )
), fields AS (
    SELECT facility, column_name, value, lag(value) OVER history AS earlier
    FROM versions UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, change_id, changed_at, facility))))
    WINDOW history AS (PARTITION BY record_id, column_name ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY row_number() OVER history > 1 AND value IS DISTINCT FROM earlier
)
SELECT facility AS permanent_facility_id, column_name, count(*) AS corrections,
       count(*) - count(earlier) AS filled, count(*) - count(value) AS cleared
FROM fields
GROUP BY ALL
