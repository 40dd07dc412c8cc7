SELECT record_id, change_id AS last_change_id, make_timestamp(epoch_us(changed_at)) AS changed_at,
       CASE WHEN kept THEN 'encounter' WHEN change_type = 'void' THEN 'void' ELSE 'dropped' END
           AS status,
       if(kept, facility_name, NULL) AS facility_name, if(kept, year, NULL) AS discharge_year,
       if(kept, stay, NULL) AS length_of_stay, if(kept, cost, NULL) AS total_costs
FROM typed_changes
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1
