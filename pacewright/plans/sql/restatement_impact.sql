WITH earlier AS (
    SELECT account_id, day AS dates, sum(spending) AS spending, sum(num_dev) AS num_dev,
           sum(price) AS price, count(*) AS n
    FROM {{detail_rows}} WHERE day IS NOT NULL GROUP BY ALL
), later AS (
    SELECT account_id, dates, sum(spending) AS spending, sum(num_dev) AS num_dev, sum(price) AS price
    FROM {{daily_fact_upsert}} GROUP BY ALL
), touched AS (
    SELECT account_id, day AS dates, count(*) AS cells_updated FROM {{winning_updates}} GROUP BY ALL
)
SELECT account_id, dates,
       coalesce(e.spending, 0)::DECIMAL(28, 2) AS spending_before,
       coalesce(l.spending, 0)::DECIMAL(28, 2) AS spending_after,
       coalesce(e.num_dev, 0)::BIGINT AS num_dev_before, coalesce(l.num_dev, 0)::BIGINT AS num_dev_after,
       coalesce(e.price, 0)::DECIMAL(28, 2) AS price_before,
       coalesce(l.price, 0)::DECIMAL(28, 2) AS price_after,
       cells_updated, e.n IS NULL AS is_new_day
FROM touched LEFT JOIN earlier e USING (account_id, dates) LEFT JOIN later l USING (account_id, dates)
WHERE spending_before <> spending_after OR num_dev_before <> num_dev_after OR price_before <> price_after
