-- Every landed discharge, cleaned and labelled.
SELECT * FROM typed_records WHERE origin = 'discharges'
