-- The latest offline model row of every host (ties on save time broken by the greatest store key).
SELECT * FROM model_snapshots WHERE stage = 'offline' AND ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY saved_at DESC, store_key DESC) = 1
