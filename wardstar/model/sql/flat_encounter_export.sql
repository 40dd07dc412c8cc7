SELECT record_id, region, facility_name, age_label AS age_group, gender, race, diagnosis,
       severity_label, payer_category, type_of_admission, patient_disposition, is_emergency,
       year AS discharge_year, stay AS length_of_stay, cost AS total_costs
FROM kept_discharges
