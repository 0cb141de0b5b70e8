SELECT * EXCLUDE (category, num_rech_dev, price) RENAME (dates AS act_weeks)
FROM daily_extract
WHERE category = 'weekly'
