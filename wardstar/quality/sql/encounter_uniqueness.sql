SELECT count(*) AS total_fact_rows,
       count(DISTINCT (hospital, patient, clinical, admission)) AS unique_encounters
FROM kept_discharges
