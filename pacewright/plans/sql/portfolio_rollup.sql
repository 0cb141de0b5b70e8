SELECT ['region', 'studio', 'month'][1 + grouping(studio) + grouping(region)] AS grain,
       month_start, studio, region, count(DISTINCT account_id) AS accounts,
       coalesce(sum(d.spending) FILTER (channel_type = '广告'), 0)::DECIMAL(28, 2) AS spending,
       coalesce(sum(num_dev), 0)::BIGINT AS num_dev, coalesce(sum(d.price), 0)::DECIMAL(28, 2) AS price,
       coalesce(sum(d.price), 0)::DOUBLE / nullif(sum(d.spending) FILTER (channel_type = '广告'), 0) AS roi
FROM (SELECT *, date_trunc('month', day)::DATE AS month_start FROM {{detail_rows}}) d
LEFT JOIN ad_accounts USING (account_id)
WHERE day IS NOT NULL AND channel_type IS NOT NULL
GROUP BY month_start, ROLLUP (studio, region)
