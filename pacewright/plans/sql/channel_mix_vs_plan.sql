WITH sums AS (
    SELECT side, account_id, channel_name, coalesce(sum(spending), 0) AS spend,
           coalesce(sum(num_dev), 0) AS ndev, coalesce(sum(price), 0) AS revenue
    FROM (SELECT 'actual' AS side, account_id, channel_name, spending, num_dev, price
          FROM {{detail_rows}} JOIN {{daily_as_of}} USING (account_id)
          UNION ALL
          SELECT 'plan', account_id, channel_name, month_spend, month_ndev, month_price
          FROM {{current_lines}})
    WHERE channel_name IS NOT NULL
    GROUP BY ALL
), mix AS (
    SELECT *, spend::DOUBLE / nullif(ndev, 0) AS cpi, revenue::DOUBLE / nullif(spend, 0) AS roi,
           spend::DOUBLE / nullif(sum(spend) OVER w, 0) AS spend_share,
           ndev::DOUBLE / nullif(sum(ndev) OVER w, 0) AS ndev_share,
           revenue::DOUBLE / nullif(sum(revenue) OVER w, 0) AS price_share
    FROM sums WINDOW w AS (PARTITION BY side, account_id)
)
SELECT account_id, channel_name, a.cpi, a.roi, a.spend_share, a.ndev_share, a.price_share,
       p.cpi AS plan_cpi, p.roi AS plan_roi, p.spend_share AS plan_spend_share,
       p.ndev_share AS plan_ndev_share, p.price_share AS plan_price_share
FROM (FROM mix WHERE side = 'actual') a
FULL JOIN (FROM mix WHERE side = 'plan') p USING (account_id, channel_name)
