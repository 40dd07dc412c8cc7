-- The fact, with the members that its ids stand for in place of the ids.
SELECT record_id, year AS discharge_year, stay AS length_of_stay, charges AS total_charges,
       cost AS total_costs, cost_per_day, has_procedure, true AS has_complete_data,
       hospital.*, patient.*, clinical.*, payment.*, admission.*
FROM kept_discharges
