WITH cells AS (
    SELECT account_id, day, channel_type, channel_name, region, campaign,
           sum(spending) AS spending, sum(num_dev) AS num_dev,
           sum(num_rech_dev) AS num_rech_dev, sum(price) AS price
    FROM {{detail_rows}} WHERE day IS NOT NULL GROUP BY ALL
), versions AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, day, channel_type, channel_name, region, campaign) AS n
    FROM (FROM cells UNION ALL BY NAME FROM {{winning_updates}})
)
SELECT account_id, day AS dates, channel_type, channel_name, region, campaign,
       coalesce(spending, 0)::DECIMAL(28, 2) AS spending, coalesce(num_dev, 0)::BIGINT AS num_dev,
       coalesce(num_rech_dev, 0)::BIGINT AS num_rech_dev, coalesce(price, 0)::DECIMAL(28, 2) AS price,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN n = 2 THEN 'updated' ELSE 'inserted' END AS action,
       update_id
FROM versions
WHERE (update_id IS NOT NULL OR n = 1) AND is_deleted IS NOT TRUE
