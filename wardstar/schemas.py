"""Names and explicit schemas of the input and fact tables. Schemas are never inferred."""

STAGING = "staging"
MALFORMED_LINES = "malformed_lines"
FACT = "fact_hospital_encounter"

# The 33 fields of a discharge record, in extract column order.
TEXT_COLUMNS = (
    "hospital_service_area",
    "hospital_county",
    "operating_certificate_number",
    "permanent_facility_id",
    "facility_name",
    "age_group",
    "zip_code_3_digits",
    "gender",
    "race",
    "ethnicity",
    "length_of_stay",
    "type_of_admission",
    "patient_disposition",
    "discharge_year",
    "ccsr_diagnosis_code",
    "ccsr_diagnosis_description",
    "ccsr_procedure_code",
    "ccsr_procedure_description",
    "apr_drg_code",
    "apr_drg_description",
    "apr_mdc_code",
    "apr_mdc_description",
    "apr_severity_of_illness_code",
    "apr_severity_of_illness_description",
    "apr_risk_of_mortality",
    "apr_medical_surgical_description",
    "payment_typology_1",
    "payment_typology_2",
    "payment_typology_3",
    "birth_weight",
    "emergency_department_indicator",
    "total_charges",
    "total_costs",
)

STAGING_SCHEMA = ", ".join(f"{name} string" for name in TEXT_COLUMNS)

DISCHARGES_SCHEMA = f"record_id bigint, {STAGING_SCHEMA}"

CHANGES_SCHEMA = (
    "change_id bigint, record_id bigint, change_type string, "
    f"changed_at timestamp, received_at timestamp, {STAGING_SCHEMA}"
)

EXTRACT_LINES_SCHEMA = "extract_id bigint, line_no bigint, line_text string"

EXTRACT_FILES_SCHEMA = "extract_id bigint, file_name string, received_at timestamp"

# record_id is null for encounters loaded from CSV, because those files have no record id column.
FACT_IDS = {
    "record_id": "bigint",
    "encounter_id": "bigint",
    "hospital_id": "int",
    "patient_id": "int",
    "clinical_id": "int",
    "payment_id": "int",
    "admission_id": "int",
}

FACT_MEASURES = {
    "discharge_year": "int",
    "length_of_stay": "int",
    "total_charges": "decimal(15,2)",
    "total_costs": "decimal(15,2)",
    "cost_per_day": "decimal(15,2)",
    "has_procedure": "boolean",
    "has_complete_data": "boolean",
}

FACT_COLUMNS = {**FACT_IDS, **FACT_MEASURES}

FACT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FACT_COLUMNS.items()
)

# Stored fact rows also track the last change applied; null if unchanged since the initial load.
MERGED_FACT_SCHEMA = f"{FACT_SCHEMA}, last_change_id bigint"
