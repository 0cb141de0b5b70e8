-- The update that counts for each cell.
SELECT * FROM {{dated_updates}}
WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, day, channel_type, channel_name, region, campaign
                           ORDER BY updated_at DESC, update_id DESC) = 1
