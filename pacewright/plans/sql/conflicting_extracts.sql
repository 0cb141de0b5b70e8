WITH measures AS (
    SELECT period_kind, account_id, day AS dates, unnest(['spending', 'num_dev', 'price']) AS measure,
           unnest([spending, num_dev, price]) AS amount
    FROM {{extract_rows}}
    WHERE day IS NOT NULL AND channel_type IN ('广告', '自然')
      AND category = if(period_kind = 'daily', 'daily', 'this_month')
)
SELECT account_id, dates, measure,
       (sum(coalesce(amount, 0)) FILTER (period_kind = 'daily'))::DECIMAL(28, 2) AS daily,
       (sum(coalesce(amount, 0)) FILTER (period_kind = 'weekly'))::DECIMAL(28, 2) AS weekly,
       (sum(coalesce(amount, 0)) FILTER (period_kind = 'monthly'))::DECIMAL(28, 2) AS monthly
FROM measures
GROUP BY account_id, dates, measure
HAVING daily <> weekly OR daily <> monthly OR weekly <> monthly
