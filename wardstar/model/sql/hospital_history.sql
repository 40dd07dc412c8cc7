WITH yearly AS (
    SELECT permanent_facility_id, year, facility_name, hospital_county, hospital_service_area,
           sum(count(*)) OVER (PARTITION BY permanent_facility_id, year) AS year_rows
    FROM typed_discharges
    WHERE permanent_facility_id <> '' AND facility_name <> '' AND year IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
    QUALIFY row_number() OVER (
        PARTITION BY permanent_facility_id, year
        ORDER BY count(*) DESC, facility_name, hospital_county, hospital_service_area) = 1
), starts AS (
    SELECT * FROM yearly
    QUALIFY [facility_name, hospital_county, hospital_service_area] IS DISTINCT FROM
        lag([facility_name, hospital_county, hospital_service_area])
            OVER (PARTITION BY permanent_facility_id ORDER BY year)
), versions AS (
    SELECT permanent_facility_id, year AS valid_from_year,
           lead(year) OVER (PARTITION BY permanent_facility_id ORDER BY year) - 1 AS valid_to_year,
           facility_name, hospital_county, hospital_service_area
    FROM starts
)
SELECT versions.*, sum(year_rows)::BIGINT AS total_rows
FROM versions
JOIN yearly ON yearly.permanent_facility_id = versions.permanent_facility_id
    AND year BETWEEN valid_from_year AND coalesce(valid_to_year, year)
GROUP BY ALL
