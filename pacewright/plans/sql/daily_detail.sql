SELECT account_id, row_no, day AS dates, channel_type, channel_name, region, campaign,
       spending, num_dev, num_rech_dev, price
FROM {{detail_rows}}
