WITH versions AS (
    SELECT record_id, changed_at, change_id, kept, year, cost,
           date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month
    FROM typed_records
    WHERE origin <> 'extracts'
), states AS (
    SELECT as_of_month, year, cost, (kept AND month IS NULL)::INTEGER AS landed,
           (kept AND 1 = row_number() OVER (
               PARTITION BY as_of_month, record_id
               ORDER BY changed_at DESC NULLS LAST, change_id DESC))::INTEGER AS live
    FROM versions
    JOIN (SELECT DISTINCT month AS as_of_month FROM versions)
        ON coalesce(month, as_of_month) <= as_of_month
)
SELECT as_of_month, year AS discharge_year, sum(live)::BIGINT AS encounters,
       sum(cost * live) AS total_costs, sum(live - landed)::BIGINT AS encounter_change,
       sum(cost * (live - landed)) AS cost_change
FROM states
WHERE live + landed > 0
GROUP BY as_of_month, year
