SELECT record_id, payer_category FROM typed_discharges
