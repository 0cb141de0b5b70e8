WITH pairs AS (
    SELECT account_id, plan_month, channel_name, region, coalesce(sum(month_spend), 0) AS spend,
           coalesce(sum(month_ndev), 0) AS ndev, coalesce(sum(month_price), 0) AS price
    FROM {{sheet_rows}}
    WHERE is_line AND channel_name IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL
), sheets AS (
    SELECT DISTINCT account_id, plan_month FROM {{sheet_rows}}
), followers AS (
    FROM sheets INTERSECT SELECT account_id, (plan_month + INTERVAL 1 MONTH)::DATE FROM sheets
)
SELECT account_id, year(plan_month)::INTEGER AS plan_year, month(plan_month)::INTEGER AS month_no,
       channel_name, region,
       CASE WHEN e.spend IS NULL THEN 'added' WHEN l.spend IS NULL THEN 'removed'
            WHEN (e.spend, e.ndev, e.price) = (l.spend, l.ndev, l.price) THEN 'same'
            ELSE 'changed' END AS change_type,
       (coalesce(l.spend, 0) - coalesce(e.spend, 0))::DECIMAL(28, 2) AS spend_change,
       (coalesce(l.ndev, 0) - coalesce(e.ndev, 0))::BIGINT AS ndev_change,
       (coalesce(l.price, 0) - coalesce(e.price, 0))::DECIMAL(28, 2) AS price_change
FROM pairs l
FULL JOIN (SELECT * REPLACE ((plan_month + INTERVAL 1 MONTH)::DATE AS plan_month) FROM pairs) e
    USING (account_id, plan_month, channel_name, region)
JOIN followers USING (account_id, plan_month)
