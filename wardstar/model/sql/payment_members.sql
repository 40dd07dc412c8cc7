-- The payment dimension without its ids.
SELECT DISTINCT payment.* FROM typed_discharges WHERE payment_typology_1 IS NOT NULL
