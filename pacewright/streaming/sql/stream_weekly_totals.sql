SELECT account_id, day - dayofweek(day)::INTEGER AS week_start, channel_type, count(*) AS row_count,
       max(day) AS last_day, coalesce(sum(d.spending), 0)::DECIMAL(28, 2) AS spending,
       coalesce(sum(num_dev), 0)::BIGINT AS num_dev, coalesce(sum(d.price), 0)::DECIMAL(28, 2) AS price,
       coalesce(sum(d.price), 0)::DOUBLE / nullif(sum(d.spending), 0) AS roi
FROM {{detail_rows}} d
WHERE day IS NOT NULL AND channel_type IS NOT NULL
GROUP BY ALL
