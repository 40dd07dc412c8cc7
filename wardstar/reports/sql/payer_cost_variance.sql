WITH means AS (
    SELECT payer_category, sum(cents) / count(*) AS own,
           sum(sum(cents)) OVER () / sum(count(*)) OVER () AS overall
    FROM kept_discharges
    GROUP BY payer_category
)
SELECT payer_category, round(own) / 100 AS avg_cost, round(overall) / 100 AS benchmark,
       round(10000 * (own - overall) / nullif(overall, 0))::BIGINT / 100 AS pct_variance
FROM means
WHERE payer_category IS NOT NULL
