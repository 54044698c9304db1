-- A new staging table of primary cards.
SELECT 'stg_primary_cards' AS target, true AS created, count(DISTINCT oracle_id) AS rows FROM printings
