WITH month_rows AS (
    FROM {{extract_rows}} JOIN {{as_of_days}} USING (period_kind, account_id)
    WHERE period_kind = 'daily' AND train_mode AND day BETWEEN plan_month AND as_of
), amounts AS (
    SELECT account_id, 'spend' AS series, day, category, spending AS amount FROM month_rows
    WHERE category = 'spending' OR (category = 'daily' AND channel_type = '广告')
    UNION ALL
    SELECT account_id, if(channel_type = '广告', 'ad_price', 'or_price'), day, category, price FROM month_rows
    WHERE category IN ('daily', 'price') AND channel_type IN ('广告', '自然')
)
SELECT account_id, series, day AS dates,
       coalesce(sum(amount) FILTER (category = 'daily'), 0)::DECIMAL(28, 2) AS detail_amount,
       coalesce(sum(amount) FILTER (category <> 'daily'), 0)::DECIMAL(28, 2) AS history_amount,
       (detail_amount - history_amount)::DECIMAL(28, 2) AS difference
FROM amounts
GROUP BY account_id, series, day
HAVING difference <> 0
