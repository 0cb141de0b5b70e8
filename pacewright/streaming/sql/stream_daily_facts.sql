SELECT account_id, day AS dates, channel_type, channel_name, region, campaign, update_id, updated_at,
       coalesce(spending, 0) AS spending, coalesce(num_dev, 0) AS num_dev,
       coalesce(num_rech_dev, 0) AS num_rech_dev, coalesce(price, 0) AS price
FROM {{winning_updates}}
WHERE is_deleted IS NOT TRUE
