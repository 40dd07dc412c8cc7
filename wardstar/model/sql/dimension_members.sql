-- The distinct members of the five dimensions in each origin and extract.
SELECT DISTINCT origin, extract_id, entry[1] AS table_name, entry[3] AS member,
       entry[4] AS business_key
FROM (
    SELECT origin, extract_id, unnest([
        ('dim_hospital', facility_name <> '', to_json(hospital), hospital.hospital_key),
        ('dim_patient', age_group IS NOT NULL, to_json(patient), patient.patient_key),
        ('dim_clinical', apr_drg_code IS NOT NULL, to_json(clinical), clinical.clinical_key),
        ('dim_payment', payment_typology_1 IS NOT NULL, to_json(payment), payment.payment_key),
        ('dim_admission', type_of_admission IS NOT NULL, to_json(admission), admission.admission_key)
    ]) AS entry
    FROM typed_records
)
WHERE entry[2]
