-- Printings, sets, release span and cheapest current price per card.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) AS rn
    FROM printings WHERE oracle_id IS NOT NULL
)
SELECT oracle_id, count(*) AS printings, count(DISTINCT "set") AS sets,
       min(CAST(released_at AS DATE)) AS first_released, max(CAST(released_at AS DATE)) AS last_released,
       min(CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2))) AS min_usd
FROM r WHERE rn = 1 GROUP BY oracle_id
