-- The well-formed lines of the extracts as staged rows.
SELECT extract_id,
       f[1] AS hospital_service_area, f[2] AS hospital_county,
       f[3] AS operating_certificate_number, f[4] AS permanent_facility_id, f[5] AS facility_name,
       f[6] AS age_group, f[7] AS zip_code_3_digits, f[8] AS gender, f[9] AS race,
       f[10] AS ethnicity, f[11] AS length_of_stay, f[12] AS type_of_admission,
       f[13] AS patient_disposition, f[14] AS discharge_year,
       f[15] AS ccsr_diagnosis_code, f[16] AS ccsr_diagnosis_description,
       f[17] AS ccsr_procedure_code, f[18] AS ccsr_procedure_description,
       f[19] AS apr_drg_code, f[20] AS apr_drg_description,
       f[21] AS apr_mdc_code, f[22] AS apr_mdc_description,
       f[23] AS apr_severity_of_illness_code, f[24] AS apr_severity_of_illness_description,
       f[25] AS apr_risk_of_mortality, f[26] AS apr_medical_surgical_description,
       f[27] AS payment_typology_1, f[28] AS payment_typology_2, f[29] AS payment_typology_3,
       f[30] AS birth_weight, f[31] AS emergency_department_indicator,
       f[32] AS total_charges, f[33] AS total_costs
FROM parsed_lines
WHERE well_formed
