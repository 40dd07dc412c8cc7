-- What becomes of each dimension row when the changes are upserted, without the ids.
WITH usable AS (
    SELECT * FROM typed_records WHERE origin = 'discharges' OR change_type <> 'void'
), reworded AS (
    SELECT to_json(clinical) AS member
    FROM usable
    GROUP BY ALL
    HAVING [max(apr_drg_description), max(ccsr_diagnosis_description)] IS DISTINCT FROM
        [max(apr_drg_description) FILTER (origin = 'discharges'),
         max(ccsr_diagnosis_description) FILTER (origin = 'discharges')]
)
SELECT table_name, business_key,
       CASE WHEN bool_and(origin = 'changes') THEN 'inserted'
            WHEN member IN (SELECT member FROM reworded) THEN 'updated'
            ELSE 'unchanged' END AS status
FROM dimension_members
WHERE origin <> 'extracts'
GROUP BY table_name, business_key, member
