SELECT record_id, change_id AS last_change_id, facility_name, payer_category,
       year AS discharge_year, stay AS length_of_stay, cost AS total_costs
FROM corrected_encounters
