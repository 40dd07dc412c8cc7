SELECT record_id, severity_label FROM typed_discharges
