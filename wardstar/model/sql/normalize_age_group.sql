SELECT record_id, age_label AS age_group FROM typed_discharges
