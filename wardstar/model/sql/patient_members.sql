-- The patient dimension without its ids.
SELECT DISTINCT patient.* FROM typed_discharges WHERE age_group IS NOT NULL
