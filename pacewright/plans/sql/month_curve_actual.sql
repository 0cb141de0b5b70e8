WITH days AS (
    SELECT period_kind, account_id, day AS dates, channel_type, sum(spending) AS spend, sum(price) AS revenue
    FROM {{extract_rows}} JOIN {{as_of_days}} USING (period_kind, account_id)
    WHERE NOT train_mode AND day IS NOT NULL
      AND category = if(period_kind = 'daily', 'spending', 'this_month')
    GROUP BY ALL
)
SELECT period_kind, account_id, dates, a.spend::DOUBLE AS pred_spend, a.revenue::DOUBLE AS ad_pred_price,
       o.revenue::DOUBLE AS or_pred_price, (a.revenue + o.revenue)::DOUBLE AS pred_price,
       if(pred_spend IS NULL, NULL, sum(a.spend) OVER w)::DOUBLE AS cum_spend,
       if(ad_pred_price IS NULL, NULL, sum(a.revenue) OVER w)::DOUBLE AS cum_ad_price,
       if(or_pred_price IS NULL, NULL, sum(o.revenue) OVER w)::DOUBLE AS cum_or_price,
       if(pred_price IS NULL, NULL, sum(a.revenue + o.revenue) OVER w)::DOUBLE AS cum_price
FROM (FROM days WHERE channel_type = '广告') a
LEFT JOIN (FROM days WHERE channel_type = '自然') o USING (period_kind, account_id, dates)
WINDOW w AS (PARTITION BY period_kind, account_id ORDER BY dates)
