SELECT permanent_facility_id,
       CASE WHEN bad_amount THEN 'unreadable_amount'
            WHEN charges IS NULL OR cost IS NULL THEN 'missing_amount'
            WHEN coalesce(facility_name, '') = '' THEN 'no_facility_name'
            WHEN age_group IS NULL THEN 'no_age_group'
            WHEN apr_drg_code IS NULL THEN 'no_drg_code'
            WHEN type_of_admission IS NULL THEN 'no_admission_type'
            ELSE 'kept' END AS outcome,
       count(*) AS total_rows
FROM typed_discharges
GROUP BY ALL
