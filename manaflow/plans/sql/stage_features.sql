-- Current record per combo effect.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) AS rn
    FROM features
)
SELECT id AS feature_id, trim(name) AS feature_name, uncountable AS is_uncountable, trim(status) AS status, _loaded_at
FROM ranked
WHERE rn = 1
