-- Newest printing per card with cleaned statuses, prices and image.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY oracle_id ORDER BY released_at DESC NULLS FIRST, _loaded_at DESC, id ASC) AS rn
    FROM printings
    WHERE oracle_id IS NOT NULL
)
SELECT oracle_id,
       id AS scryfall_id,
       name AS card_name,
       CAST(released_at AS DATE) AS released_date,
       set_name,
       rarity,
       array_to_string(color_identity, '') AS color_identity,
       upper(nullif(trim(legalities.commander), '')) AS legal_commander,
       upper(nullif(trim(legalities.modern), '')) AS legal_modern,
       CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2)) AS price_usd,
       CAST(nullif(trim(prices.eur), '') AS DECIMAL(18, 2)) AS price_eur,
       CAST(nullif(trim(prices.tix), '') AS DECIMAL(18, 2)) AS price_tix,
       nullif(trim(image_uris.small), '') AS image_small
FROM ranked
WHERE rn = 1
