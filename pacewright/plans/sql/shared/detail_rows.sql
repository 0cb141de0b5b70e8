-- The campaign rows of the daily extract.
SELECT * FROM {{extract_rows}} WHERE period_kind = 'daily' AND category = 'daily'
