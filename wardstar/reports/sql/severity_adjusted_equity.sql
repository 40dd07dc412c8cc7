WITH races AS (
    SELECT race, severity_label, count(*) AS n, sum(stay) AS days, count(stay) AS stays,
           sum(days) OVER peers AS peer_days, sum(stays) OVER peers AS peer_stays
    FROM kept_discharges
    GROUP BY race, severity_label
    WINDOW peers AS (PARTITION BY severity_label)
)
SELECT race, severity_label, n AS total_cases, round(100 * days / stays) / 100 AS group_avg_los,
       round(100 * peer_days / peer_stays) / 100 AS benchmark_los,
       round(100 * (days * peer_stays - peer_days * stays) / (stays * peer_stays))::BIGINT / 100
           AS los_variance
FROM races
WHERE race IS NOT NULL AND n >= 100
