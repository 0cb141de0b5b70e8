SELECT account_id, plan_month, row_no, channel_name, region, month_spend, month_ndev,
       if(isfinite(spend_daily), spend_daily, NULL) AS spend_daily,
       if(isfinite(ndev_daily), ndev_daily, NULL) AS ndev_daily,
       if(isfinite(month_roi), month_roi, NULL) AS month_roi,
       if(isfinite(week_roi), week_roi, NULL) AS week_roi,
       month_price,
       if(isfinite(retent_rate), retent_rate, NULL) AS retent_rate,
       if(isfinite(spend_daily * 7 * week_roi), spend_daily * 7 * week_roi, NULL) AS week_ad_price
FROM {{sheet_rows}}
WHERE is_line
