WITH mix AS (
    SELECT account_id, as_of,
           coalesce(sum(price) FILTER (channel_type = '广告'), 0)::DECIMAL(28, 2) AS price_ad,
           coalesce(sum(price) FILTER (channel_type = '自然'), 0)::DECIMAL(28, 2) AS price_or,
           coalesce(sum(num_dev) FILTER (channel_type = '自然'), 0)::BIGINT AS num_dev_or,
           coalesce(sum(num_dev) FILTER (channel_name = '商务'), 0)::BIGINT AS num_dev_bu,
           coalesce(sum(num_dev) FILTER (region = '中东T1'), 0)::BIGINT AS num_dev_core,
           coalesce(sum(num_dev) FILTER (region = '中东T1' AND channel_type = '自然'),
                    0)::BIGINT AS num_dev_or_core
    FROM {{detail_rows}} JOIN {{daily_as_of}} USING (account_id)
    WHERE day = as_of
    GROUP BY ALL
)
SELECT account_id, as_of, spending AS spend_all, num_dev AS num_dev_all, price AS price_all,
       price_ad, price_or, num_dev_or, num_dev_bu, num_dev_core, num_dev_or_core,
       num_dev_core - num_dev_or_core AS num_dev_ad_core,
       num_dev_or / nullif(num_dev, 0) AS or_share, num_dev_bu / nullif(num_dev, 0) AS bu_share,
       num_dev_core / nullif(num_dev, 0) AS core_share,
       spending_pct AS spend_all_pct, num_dev_pct AS num_dev_all_pct
FROM mix JOIN {{day_over_day}} USING (account_id)
WHERE dates = as_of
