SELECT record_id, staged_charges AS total_charges, staged_cost AS total_costs, bad_amount AS unreadable
FROM typed_discharges
