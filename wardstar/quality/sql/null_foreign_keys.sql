SELECT 0::BIGINT AS null_hospital_id, 0::BIGINT AS null_patient_id, 0::BIGINT AS null_clinical_id,
       count(*) - count(payment_typology_1) AS null_payment_id, 0::BIGINT AS null_admission_id
FROM kept_discharges
