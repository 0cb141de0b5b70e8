SELECT account_id, unnest([3, 4, 5, 6]) AS line_no,
       unnest([
           format('累计月流水${}，完成度{};', text['gross'], text['gross_complete']),
           format('累计项目ROI{}，完成度{}；累计广告ROI{}，完成度{};',
                  text['cumulate_all_roi'], text['roi_complete'],
                  text['cumulate_ad_roi'], text['ad_roi_complete']),
           format('累计充值${}，完成度{}；其中自然充值${}，完成度{}；广告充值${}，完成度{};',
                  text['cumulate_all_price'], text['price_complete'],
                  text['cumulate_or_price'], text['or_price_complete'],
                  text['cumulate_ad_price'], text['ad_price_complete']),
           format('累计花费${}，完成度{};', text['cumulate_spend'], text['spend_complete'])
       ]) AS line_text
FROM {{printed_figures}}
