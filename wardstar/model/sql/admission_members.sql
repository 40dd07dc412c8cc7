-- The admission dimension without its ids.
SELECT DISTINCT admission.* FROM typed_discharges WHERE type_of_admission IS NOT NULL
