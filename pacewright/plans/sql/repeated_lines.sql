SELECT account_id, min(row_no) AS row_no, dates, channel_type, channel_name, region, campaign,
       count(*) - 1 AS copies,
       coalesce(sum(spending) - spending, 0)::DECIMAL(28, 2) AS surplus_spending,
       coalesce(sum(num_dev) - num_dev, 0)::BIGINT AS surplus_num_dev,
       coalesce(sum(price) - price, 0)::DECIMAL(28, 2) AS surplus_price
FROM daily_extract
WHERE category = 'daily'
GROUP BY account_id, dates, channel_type, channel_name, region, campaign,
         spending, num_dev, num_rech_dev, price
HAVING copies > 0
