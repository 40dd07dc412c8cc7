WITH deviations AS (
    SELECT *, 2 * (sqrt(deaths) - sqrt(expected_deaths)) AS z
    FROM risk_adjusted_outcomes
    WHERE expected_deaths > 0
), winsorised AS (
    SELECT *, least(greatest(z, quantile_cont(z, 0.1) OVER ()), quantile_cont(z, 0.9) OVER ()) AS w
    FROM deviations
), widened AS (
    SELECT *, sqrt(greatest(avg(w * w) OVER (), 1)) AS spread FROM winsorised
)
SELECT facility_name, total_cases, death_ratio,
       pow(greatest(1 - 1.96 * spread / (2 * sqrt(expected_deaths)), 0), 2) AS lower_limit,
       pow(1 + 1.96 * spread / (2 * sqrt(expected_deaths)), 2) AS upper_limit,
       CASE WHEN z > 1.96 * spread THEN 'Above' WHEN z < -1.96 * spread THEN 'Below'
            ELSE 'Within' END AS position
FROM widened
