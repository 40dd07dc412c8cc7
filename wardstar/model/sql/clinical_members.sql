-- The clinical dimension without its ids.
SELECT clinical.apr_drg_code, clinical.ccsr_diagnosis_code, clinical.apr_severity_code,
       max(ccsr_diagnosis_description) AS ccsr_diagnosis_description,
       max(apr_drg_description) AS apr_drg_description,
       clinical.severity_label, clinical.clinical_key
FROM typed_discharges
WHERE apr_drg_code IS NOT NULL
GROUP BY clinical
