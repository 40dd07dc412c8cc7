WITH shares AS (
    SELECT column_name, year::BIGINT AS year, value,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, year) AS share
    FROM typed_discharges UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        age_group, race, type_of_admission, patient_disposition, ccsr_procedure_code,
        apr_drg_description, apr_severity_of_illness_code, payment_typology_1))
    WHERE year IS NOT NULL
    GROUP BY column_name, year, value
), compared AS (
    SELECT coalesce(now.column_name, past.column_name) AS column_name,
           coalesce(now.year, past.year + 1) AS year, now.share AS now, past.share AS past
    FROM shares now
    FULL JOIN shares past ON now.column_name = past.column_name AND now.year = past.year + 1
        AND now.value IS NOT DISTINCT FROM past.value
)
SELECT column_name, year::INTEGER AS discharge_year,
       count(*) - count(past) AS new_values, count(*) - count(now) AS lost_values,
       sum(abs(coalesce(now, 0) - coalesce(past, 0))) / 2 AS drift
FROM compared
GROUP BY column_name, year
HAVING count(now) > 0 AND count(past) > 0
