-- The hospital dimension without its ids.
SELECT DISTINCT hospital.* FROM typed_discharges WHERE facility_name <> ''
