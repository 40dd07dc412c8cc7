SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, region, count(*) AS changes,
       count(*) FILTER (change_type = 'add') AS adds,
       count(*) FILTER (change_type = 'void') AS voids,
       count(*) FILTER (change_type <> 'void' AND NOT kept) AS unusable,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 24 * 3600e6) AS late_changes
FROM typed_changes
GROUP BY ALL
