SELECT record_id, stay AS length_of_stay, year AS discharge_year, bad_integer AS unreadable
FROM typed_discharges
