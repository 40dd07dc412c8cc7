WITH gaps AS (
    SELECT race, stay, stay - avg(stay) OVER () AS overall,
           stay - avg(stay) OVER (PARTITION BY apr_drg_code, apr_severity_of_illness_code) AS clinical,
           stay - avg(stay) OVER (PARTITION BY apr_drg_code, apr_severity_of_illness_code,
                                               facility_name) AS in_facility
    FROM kept_discharges
    WHERE stay IS NOT NULL
)
SELECT race, count(*) AS total_cases, avg(stay) AS avg_los, favg(overall) AS raw_gap,
       favg(clinical) AS clinical_gap, favg(in_facility) AS within_facility_gap
FROM gaps
WHERE race IS NOT NULL
GROUP BY race
HAVING total_cases >= 100
