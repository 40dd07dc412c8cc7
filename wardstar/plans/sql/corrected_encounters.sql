-- The encounters after every change has been applied.
SELECT * FROM typed_records
WHERE origin <> 'extracts'
QUALIFY kept AND 1 = row_number() OVER (
    PARTITION BY record_id ORDER BY changed_at DESC NULLS LAST, change_id DESC)
