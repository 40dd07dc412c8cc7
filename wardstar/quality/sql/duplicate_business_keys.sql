SELECT table_name, business_key AS hospital_key, count(*) AS count
FROM dimension_members
WHERE origin = 'discharges'
GROUP BY ALL
HAVING count > 1
