-- Current secondary record per card.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY oracleid ORDER BY _loaded_at DESC, id ASC) AS rn
    FROM combo_cards
    WHERE oracleid IS NOT NULL
)
SELECT oracleid AS oracle_id,
       id AS cs_card_id,
       trim(name) AS card_name,
       upper(trim(identity)) AS color_identity,
       manavalue AS cmc,
       trim(latestprintingset) AS latest_printing_set,
       CASE
           WHEN keywords IS NULL OR keywords = '' THEN CAST([] AS VARCHAR[])
           WHEN keywords LIKE '[%' THEN
               CASE WHEN regexp_replace(regexp_replace(keywords, '[\[\]'']', '', 'g'), '\s*,\s*', ',', 'g') = ''
                    THEN CAST([] AS VARCHAR[])
                    ELSE string_split(regexp_replace(regexp_replace(keywords, '[\[\]'']', '', 'g'), '\s*,\s*', ',', 'g'), ',')
               END
           ELSE [keywords]
       END AS keywords_array,
       CASE WHEN legalities.commander THEN 'LEGAL' WHEN NOT legalities.commander THEN 'NOT_LEGAL' END AS legal_commander,
       CAST(nullif(trim(prices.tcgplayer), '') AS DECIMAL(18, 2)) AS price_tcgplayer,
       gamechanger AS is_gamechanger
FROM ranked
WHERE rn = 1
