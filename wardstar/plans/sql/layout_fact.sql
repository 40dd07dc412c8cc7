WITH hospital AS (
    SELECT facility_name FROM kept_discharges GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1
), clinical AS (
    SELECT apr_drg_code FROM kept_discharges GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT 'all' AS selection, count(*) AS encounters, sum(cost) AS total_costs FROM kept_discharges
UNION ALL SELECT 'year', count(*), sum(cost) FROM kept_discharges
    WHERE year = (SELECT max(year) FROM kept_discharges)
UNION ALL SELECT 'hospital', count(*), sum(cost) FROM kept_discharges NATURAL JOIN hospital
UNION ALL SELECT 'clinical', count(*), sum(cost) FROM kept_discharges NATURAL JOIN clinical
UNION ALL SELECT 'cost', count(*), sum(cost) FROM kept_discharges WHERE cost >= 100000
