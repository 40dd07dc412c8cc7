SELECT facility_name,
       CASE WHEN patient_disposition IS NULL THEN 'Unknown'
            WHEN contains(lower(patient_disposition), 'expired') THEN 'Expired'
            WHEN contains(lower(patient_disposition), 'skilled nursing') THEN 'Skilled Nursing'
            WHEN contains(lower(patient_disposition), 'home') THEN 'Home'
            ELSE 'Other' END AS outcome,
       count(*) AS total_cases,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY facility_name) AS share_pct,
       avg(cents) / 100 AS avg_cost, avg(stay) AS avg_los
FROM kept_discharges
GROUP BY facility_name, outcome
