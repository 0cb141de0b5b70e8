WITH dated AS (
    SELECT *, day(dates)::INTEGER AS own_day FROM {{period_daily}}
    WHERE period_kind = 'weekly' AND dates IS NOT NULL AND channel_type IS NOT NULL
), running AS (
    SELECT account_id, day_of_month, month_category,
           coalesce(sum(price) FILTER (own_day <= day_of_month), 0)::DECIMAL(28, 2) AS revenue,
           revenue::DOUBLE
               / nullif(sum(spending) FILTER (own_day <= day_of_month AND channel_type = '广告'), 0) AS roi
    FROM (SELECT DISTINCT account_id, own_day AS day_of_month FROM dated) JOIN dated USING (account_id)
    GROUP BY account_id, day_of_month, month_category
    HAVING day_of_month <= max(own_day)
)
SELECT account_id, day_of_month,
       max(revenue) FILTER (month_category = 'this_month') AS this_cum_price,
       max(roi) FILTER (month_category = 'this_month') AS this_cum_roi,
       max(revenue) FILTER (month_category = 'last_month') AS last_cum_price,
       max(roi) FILTER (month_category = 'last_month') AS last_cum_roi,
       max(revenue) FILTER (month_category = 'last_year_month') AS last_year_cum_price,
       max(roi) FILTER (month_category = 'last_year_month') AS last_year_cum_roi
FROM running
GROUP BY ALL
