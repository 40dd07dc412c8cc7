SELECT record_id, hospital.hospital_key, patient.patient_key, clinical.clinical_key,
       payment.payment_key, admission.admission_key
FROM typed_discharges
