WITH coded AS (
    SELECT unnest(['ccsr_diagnosis', 'ccsr_procedure', 'apr_drg', 'apr_mdc']) AS code_system,
           unnest([ccsr_diagnosis_code, ccsr_procedure_code, apr_drg_code, apr_mdc_code]) AS code,
           unnest([ccsr_diagnosis_description, ccsr_procedure_description,
                   apr_drg_description, apr_mdc_description]) AS description
    FROM discharges
), counted AS (
    SELECT *, count(*) AS n FROM coded WHERE code || description IS NOT NULL GROUP BY ALL
)
SELECT code_system, code, count(*) AS descriptions, sum(n)::BIGINT AS total_rows,
       first(description ORDER BY n DESC, description) AS commonest_description,
       max(n) AS commonest_rows, max(description) AS greatest_description
FROM counted
GROUP BY ALL
HAVING descriptions > 1
