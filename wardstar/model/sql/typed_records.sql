-- The rows of all three origins with their raw text, cleaned numbers, labels and dimension members.
WITH landed AS (
    SELECT 'discharges' AS origin, * FROM discharges
    UNION ALL BY NAME SELECT 'changes' AS origin, * FROM discharge_changes
    UNION ALL BY NAME SELECT 'extracts' AS origin, * FROM extract_rows
), parsed AS (
    SELECT *,
           [TRY_CAST(regexp_extract(regexp_replace(text, '[$,]', '', 'g'),
                                    '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)
                     AS DECIMAL(24, 8))
            FOR text IN [total_charges, total_costs]] AS amounts,
           [TRY_CAST(regexp_extract(text, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)
            FOR text IN [replace(length_of_stay, '+', ''), discharge_year]] AS integers
    FROM landed
), cleaned AS (
    SELECT * EXCLUDE (amounts, integers),
           CASE WHEN abs(amounts[1]) < 9999999999999.995 THEN amounts[1] END AS staged_charges,
           CASE WHEN abs(amounts[2]) < 9999999999999.995 THEN amounts[2] END AS staged_cost,
           integers[1] AS stay,
           integers[2] AS year,
           coalesce(hospital_service_area, 'Unknown') AS region,
           -- The age bands, severity codes, payer words and placeholders of the vocabulary.
           CASE WHEN age_group IN ('0 to 17', '18 to 29', '30 to 49', '50 to 69')
                    THEN replace(age_group, ' to ', '-')
                WHEN age_group = '70 or Older' THEN '70+'
                ELSE age_group END AS age_label,
           CASE WHEN apr_severity_of_illness_code IN ('3', '4') THEN 'High Severity'
                WHEN apr_severity_of_illness_code IN ('0', '1', '2') THEN 'Low-Moderate Severity'
                ELSE 'Unknown' END AS severity_label,
           CASE WHEN payment_typology_1 IS NULL THEN NULL
                WHEN regexp_matches(payment_typology_1, 'Medicare') THEN 'Medicare'
                WHEN regexp_matches(payment_typology_1, 'Medicaid') THEN 'Medicaid'
                WHEN regexp_matches(payment_typology_1, 'Private|Commercial|Blue Cross|Managed Care')
                    THEN 'Private'
                WHEN regexp_matches(payment_typology_1, 'Self') THEN 'Self-Pay'
                WHEN regexp_matches(payment_typology_1, 'Federal|State|Local|VA|Corrections')
                    THEN 'Government'
                ELSE 'Other' END AS payer_category,
           emergency_department_indicator = 'Y' AS is_emergency,
           coalesce(ccsr_procedure_code NOT IN ('', 'nan', 'NaN', 'N/A'), false) AS has_procedure,
           coalesce(contains(patient_disposition, 'Expired'), false)::INTEGER AS died,
           coalesce(contains(patient_disposition, 'Home'), false)::INTEGER AS went_home,
           coalesce(contains(patient_disposition, 'Skilled Nursing'), false)::INTEGER AS transferred
    FROM parsed
)
SELECT *,
       round(staged_charges, 2)::DECIMAL(15, 2) AS charges,
       round(staged_cost, 2)::DECIMAL(15, 2) AS cost,
       (round(staged_cost, 2) * 100)::BIGINT AS cents,
       (CASE WHEN stay > 0 THEN round((staged_cost * 100)::DOUBLE / stay)::BIGINT END * 0.01)
           ::DECIMAL(15, 2) AS cost_per_day,
       (staged_charges IS NULL AND regexp_matches(total_charges, '[^$,]')
           OR staged_cost IS NULL AND regexp_matches(total_costs, '[^$,]')) IS TRUE AS bad_amount,
       stay IS NULL AND length_of_stay IS NOT NULL
           OR year IS NULL AND discharge_year IS NOT NULL AS bad_integer,
       coalesce(facility_name, '') <> '' AND change_type IS DISTINCT FROM 'void'
           AND list_count([age_group, apr_drg_code, type_of_admission]) = 3
           AND staged_charges + staged_cost IS NOT NULL AS kept,
       {'permanent_facility_id': coalesce(permanent_facility_id, 'Unknown'),
        'facility_name': facility_name,
        'hospital_county': coalesce(hospital_county, 'Unknown'),
        'hospital_service_area': region,
        'hospital_key': md5(concat(permanent_facility_id, facility_name, hospital_county,
                                   hospital_service_area))} AS hospital,
       {'age_group': age_label, 'gender': gender, 'race': race, 'ethnicity': ethnicity,
        'patient_key': md5(concat(age_group, gender, race, ethnicity))} AS patient,
       {'apr_drg_code': apr_drg_code, 'ccsr_diagnosis_code': ccsr_diagnosis_code,
        'apr_severity_code': apr_severity_of_illness_code, 'severity_label': severity_label,
        'clinical_key': md5(concat(apr_drg_code, ccsr_diagnosis_code,
                                   apr_severity_of_illness_code))} AS clinical,
       {'payment_typology': payment_typology_1, 'payer_category': payer_category,
        'payment_key': md5(payment_typology_1)} AS payment,
       {'type_of_admission': type_of_admission, 'patient_disposition': patient_disposition,
        'is_emergency': is_emergency,
        'admission_key': md5(concat(type_of_admission, patient_disposition,
                                    left(is_emergency::VARCHAR, 1)))} AS admission
FROM cleaned
