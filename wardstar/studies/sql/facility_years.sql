-- Each facility's volume and spend in each region and year.
SELECT region, facility_name, year, count(*) AS n, sum(cents) AS spent, avg(cents) / 100 AS mean,
       dense_rank() OVER (PARTITION BY region, year ORDER BY n DESC) AS place
FROM kept_discharges
WHERE year IS NOT NULL
GROUP BY region, facility_name, year
