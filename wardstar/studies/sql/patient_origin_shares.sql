SELECT zip_code_3_digits, facility_name, count(*) AS encounters,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY zip_code_3_digits) AS area_share_pct,
       100 * count(*) / sum(count(*)) OVER facility AS facility_share_pct,
       100 * sum(count(*)) OVER (facility ORDER BY count(*) DESC, zip_code_3_digits)
           / sum(count(*)) OVER facility AS cumulative_facility_pct
FROM kept_discharges
WHERE zip_code_3_digits <> ''
GROUP BY zip_code_3_digits, facility_name
WINDOW facility AS (PARTITION BY facility_name)
