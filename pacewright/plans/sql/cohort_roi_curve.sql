WITH ages AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS age_week,
           unnest([cum_rech_ndev_week1, cum_rech_ndev_week2, cum_rech_ndev_week3,
                   cum_rech_ndev_week4, cum_rech_ndev_week5]) AS payers,
           unnest([cum_price_week1, cum_price_week2, cum_price_week3,
                   cum_price_week4, cum_price_week5]) AS revenue
    FROM {{weekly_cohorts}} WHERE act_weeks IS NOT NULL AND channel_name IS NOT NULL
), sums AS (
    SELECT account_id, act_weeks, channel_name, age_week,
           coalesce(sum(spending), 0)::DECIMAL(28, 2) AS spending,
           coalesce(sum(num_dev), 0)::BIGINT AS num_dev,
           coalesce(sum(payers), 0)::BIGINT AS cum_payers, sum(revenue)::DECIMAL(28, 2) AS cum_price
    FROM ages WHERE revenue IS NOT NULL GROUP BY ALL
)
SELECT *, cum_price::DOUBLE / nullif(spending, 0) AS roi, cum_payers / nullif(num_dev, 0) AS pay_rate,
       cum_price::DOUBLE / nullif(num_dev, 0) AS price_per_device,
       spending > 0 AND cum_price >= spending AS paid_back
FROM sums
