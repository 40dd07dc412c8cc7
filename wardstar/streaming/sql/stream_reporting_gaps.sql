WITH times AS (
    SELECT DISTINCT permanent_facility_id, make_timestamp(epoch_us(changed_at)) AS silent_from
    FROM discharge_changes
)
SELECT *, lead(silent_from) OVER (PARTITION BY permanent_facility_id ORDER BY silent_from)
    AS silent_until
FROM times
QUALIFY permanent_facility_id <> ''
    AND coalesce(silent_until, max(silent_from) OVER ()) > silent_from + INTERVAL 168 HOUR
