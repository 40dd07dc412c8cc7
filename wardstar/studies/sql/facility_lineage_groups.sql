WITH RECURSIVE licences AS (
    SELECT permanent_facility_id AS id, nullif(operating_certificate_number, '') AS certificate,
           count(*) AS n
    FROM discharges
    WHERE permanent_facility_id <> ''
    GROUP BY ALL
), reach(id, other) AS (
    SELECT id, id FROM licences
    UNION
    SELECT reach.id, far.id
    FROM reach JOIN licences near ON near.id = reach.other JOIN licences far USING (certificate)
), grouped AS (
    SELECT id, min(other) AS group_id FROM reach GROUP BY id
)
SELECT id AS permanent_facility_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       sum(sum(n)) OVER (PARTITION BY group_id)::BIGINT AS group_rows
FROM licences
JOIN grouped USING (id)
GROUP BY id, group_id
