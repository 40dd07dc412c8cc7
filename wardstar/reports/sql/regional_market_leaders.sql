SELECT region, facility_name, n AS total_encounters, round(mean_cents) / 100 AS avg_cost_per_case,
       round(mean_tenths) / 10 AS avg_los, place AS regional_volume_rank
FROM regional_facilities
WHERE place <= 5
