WITH detail AS (
    SELECT *, struct_pack(spending, num_dev, num_rech_dev, price) AS m FROM {{daily_detail}}
), tagged AS (
    SELECT account_id, m, 'type' AS grain, channel_type FROM detail WHERE channel_type NOTNULL
    UNION ALL BY NAME
    SELECT account_id, m, 'channel_region' AS grain, channel_name, region
    FROM detail WHERE channel_name NOTNULL AND region NOTNULL
    UNION ALL BY NAME
    SELECT account_id, m, 'day' AS grain, dates FROM detail WHERE dates NOTNULL
    UNION ALL BY NAME
    SELECT account_id, m, 'type_day' AS grain, channel_type, dates
    FROM detail WHERE channel_type NOTNULL AND dates NOTNULL
    UNION ALL BY NAME
    SELECT account_id, m, 'channel_day' AS grain, channel_name, dates
    FROM detail WHERE channel_name NOTNULL AND dates NOTNULL
    UNION ALL BY NAME
    SELECT account_id, m, 'region_day' AS grain, region, dates
    FROM detail WHERE region NOTNULL AND dates NOTNULL
    UNION ALL BY NAME
    SELECT account_id, m, 'type_region_day' AS grain, channel_type, region, dates
    FROM detail WHERE channel_type NOTNULL AND region NOTNULL AND dates NOTNULL
    UNION ALL BY NAME
    SELECT account_id, m, 'total' AS grain FROM detail WHERE channel_type NOTNULL
)
SELECT account_id, grain, channel_type, channel_name, region, dates,
       coalesce(sum(m.spending), 0)::DECIMAL(28, 2) AS spending,
       coalesce(sum(m.num_dev), 0)::BIGINT AS num_dev,
       coalesce(sum(m.num_rech_dev), 0)::BIGINT AS num_rech_dev,
       coalesce(sum(m.price), 0)::DECIMAL(28, 2) AS price,
       price::DOUBLE / nullif(spending, 0) AS roi
FROM tagged
GROUP BY account_id, grain, channel_type, channel_name, region, dates
