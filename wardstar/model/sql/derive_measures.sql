SELECT record_id, cost_per_day, has_procedure, charges + cost IS NOT NULL AS has_complete_data,
       is_emergency
FROM typed_discharges
