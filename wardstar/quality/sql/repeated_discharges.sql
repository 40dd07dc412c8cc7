WITH repeats AS (
    SELECT * EXCLUDE (record_id), min(record_id) AS first_record_id,
           max(record_id) AS last_record_id, count(*) AS copies
    FROM discharges
    GROUP BY ALL
    HAVING copies > 1
)
SELECT first_record_id, last_record_id, copies, repeats.facility_name,
       (cost * (copies - 1))::DECIMAL(38, 2) AS surplus_cost
FROM repeats
LEFT JOIN kept_discharges ON record_id = first_record_id
