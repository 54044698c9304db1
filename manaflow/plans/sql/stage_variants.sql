-- Current record per combo variant.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) AS rn
    FROM variants
)
SELECT id AS variant_id,
       trim(status) AS status,
       trim(identity) AS color_identity,
       spoiler AS is_spoiler,
       "of" AS combo_cards,
       CAST(manavalueneeded AS INTEGER) AS mana_value_needed,
       CAST(popularity AS INTEGER) AS popularity,
       CASE WHEN legalities.commander THEN 'LEGAL' WHEN NOT legalities.commander THEN 'NOT_LEGAL' END AS legal_commander,
       CAST(nullif(trim(prices.tcgplayer), '') AS DECIMAL(18, 2)) AS price_tcgplayer,
       CAST(nullif(trim(prices.cardmarket), '') AS DECIMAL(18, 2)) AS price_cardmarket,
       CAST(nullif(trim(prices.cardkingdom), '') AS DECIMAL(18, 2)) AS price_cardkingdom
FROM ranked
WHERE rn = 1
