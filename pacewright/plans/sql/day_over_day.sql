WITH days AS (
    SELECT account_id, day AS dates, coalesce(sum(spending), 0)::DECIMAL(28, 2) AS spending,
           coalesce(sum(num_dev), 0)::BIGINT AS num_dev, coalesce(sum(price), 0)::DECIMAL(28, 2) AS price
    FROM {{detail_rows}} WHERE day IS NOT NULL GROUP BY ALL
)
SELECT account_id, dates, lag(dates) OVER w AS prev_date, spending, num_dev, price,
       spending::DOUBLE / nullif(lag(spending) OVER w, 0) - 1 AS spending_pct,
       num_dev / nullif(lag(num_dev) OVER w, 0) - 1 AS num_dev_pct,
       price::DOUBLE / nullif(lag(price) OVER w, 0) - 1 AS price_pct
FROM days
WINDOW w AS (PARTITION BY account_id ORDER BY dates)
