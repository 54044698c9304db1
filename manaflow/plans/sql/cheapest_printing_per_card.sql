-- Cheapest priced printing per card in the newest load.
WITH latest AS (
    SELECT DISTINCT oracle_id, id, "set", CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2)) AS usd
    FROM printings
    WHERE _loaded_at = (SELECT max(_loaded_at) FROM printings) AND oracle_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY oracle_id ORDER BY usd ASC, id ASC) AS rn
    FROM latest
    WHERE usd IS NOT NULL
)
SELECT oracle_id, id, "set", usd FROM ranked WHERE rn = 1
