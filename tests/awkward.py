"""Synthetic edge-case rows: valid input with unusual or deliberately corrupted values."""

from tests.support import (
    make_change,
    csv_line,
    make_extract_lines,
    make_extract_file_row,
    record,
    make_records,
)
from wardstar.schemas import TEXT_COLUMNS
from wardstar.sources.tables import CHANGES, DISCHARGES, EXTRACT_FILES, EXTRACT_LINES

_EDGE_CASE_RECORDS = [
    *(record(**{name: None}) for name in TEXT_COLUMNS),
    *(record(**{name: ""}) for name in TEXT_COLUMNS),
    dict.fromkeys(TEXT_COLUMNS),
    dict.fromkeys(TEXT_COLUMNS),
    dict.fromkeys(TEXT_COLUMNS, ""),
    record(apr_drg_code="1", ccsr_diagnosis_code="23"),
    record(apr_drg_code="12", ccsr_diagnosis_code="3"),
    record(hospital_county=None, hospital_service_area="Unknown"),
    record(hospital_county="Unknown", hospital_service_area=None),
    record(facility_name=' Ünïcode "\U0001f3e5", \\ ward\r\nsecond line '),
    record(facility_name="\uff21 wide", total_costs="-$7.005", length_of_stay="+ 3"),
    record(total_costs="1.25e3", total_charges="\t.5\n", discharge_year=2**31 - 1),
    record(total_costs="(5.00)"),
    record(total_charges="9999999999999.995"),
    record(length_of_stay="-4", discharge_year=-(2**31)),
    *make_records(
        120, facility_name="Free Clinic", hospital_service_area="Isle", total_costs="0"
    ),
    *make_records(
        3,
        facility_name="Free Clinic",
        hospital_service_area="Isle",
        discharge_year=2023,
    ),
    *make_records(
        110,
        facility_name="No Stays",
        race="Race Z",
        apr_drg_code="Z",
        length_of_stay=None,
    ),
]

_EDGE_CASE_CHANGES = [
    make_change(-1, -1, "void", "2024-03-02"),
    make_change(-2, -1, "replace", "2024-03-01", "2024-09-01", total_costs=1),
    make_change(-3, -900, "void", "2024-01-31T23:59:59.999999"),
    make_change(-4, -900, "amend", "2024-02-01", discharge_year=1999),
    make_change(-6, -901, "add", "2024-04-01", total_costs=6),
    make_change(-5, -901, "add", "2024-04-01", total_costs=5),
    *[
        make_change(
            -7,
            -902,
            "add",
            "2024-05-01",
            "2024-05-02",
            apr_drg_code="001",
            total_costs="9e6",
        )
    ]
    * 3,
    make_change(-8, -2, "replace", "1969-12-31T23:00", "2024-05-01", facility_name=""),
    make_change(
        -9, -903, "add", "2024-07-20", permanent_facility_id=None, total_costs="1e15"
    ),
]

_EDGE_CASE_LINES = [
    *make_extract_lines(
        -1,
        [
            record(),
            record(),
            record(facility_name='"', gender=""),
            record(race='a""b,'),
        ],
    ),
    *make_extract_lines(
        -2, ["", "  ", csv_line(record())[:-1], csv_line(record(race="a\nb")), record()]
    ),
    *make_extract_lines(-3, [record(discharge_year=1990)]),
    *make_extract_lines(
        -4, [record(length_of_stay="", age_group=None), record(gender=None)]
    )[1:],
]

EDGE_CASE_ROWS = {
    DISCHARGES: [
        row | {"record_id": -row_number}
        for row_number, row in enumerate(_EDGE_CASE_RECORDS, start=1)
    ],
    CHANGES: _EDGE_CASE_CHANGES,
    EXTRACT_LINES: _EDGE_CASE_LINES,
    EXTRACT_FILES: [
        make_extract_file_row(-1, "2025-01-01"),
        make_extract_file_row(-2, "2024-07-01"),
        make_extract_file_row(-4, "2025-01-01"),
    ],
}
