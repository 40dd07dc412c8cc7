-- The facilities of each region that have at least 100 encounters.
SELECT region, facility_name, count(*) AS n, sum(cents) / count(*) AS mean_cents,
       10 * sum(stay) / count(stay) AS mean_tenths,
       dense_rank() OVER (PARTITION BY region ORDER BY n DESC) AS place
FROM kept_discharges
GROUP BY region, facility_name
HAVING n >= 100
