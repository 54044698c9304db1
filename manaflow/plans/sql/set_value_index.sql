-- Priced cards, total and median cheapest USD price per set and load.
WITH per_card AS (
    SELECT "set", _loaded_at, oracle_id, min(CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2))) AS card_usd
    FROM printings WHERE oracle_id IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING min(CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2))) IS NOT NULL
)
SELECT "set", _loaded_at, count(*) AS priced_cards, CAST(sum(card_usd) AS DECIMAL(28, 2)) AS total_value,
       median(CAST(card_usd AS DOUBLE)) AS median_card_usd
FROM per_card GROUP BY 1, 2
