-- Current state of every printing ever seen.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) AS rn FROM printings)
SELECT id, oracle_id, name, CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2)) AS usd, _loaded_at AS last_seen, _loaded_at = (SELECT max(_loaded_at) FROM printings) AS is_current
FROM r WHERE rn = 1
