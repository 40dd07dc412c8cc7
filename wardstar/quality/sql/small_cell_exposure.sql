WITH crowds AS (
    SELECT facility_name,
           count(*) OVER (PARTITION BY facility_name, year, zip_code_3_digits, age_label, gender,
                                       race, ethnicity) AS crowd
    FROM kept_discharges
)
SELECT facility_name, count(*) AS encounters, count(*) FILTER (crowd < 11) AS exposed_encounters,
       count(*) FILTER (crowd = 1) AS unique_encounters,
       100 * exposed_encounters / encounters AS exposed_pct, favg(1 / crowd) AS mean_risk
FROM crowds
GROUP BY facility_name
