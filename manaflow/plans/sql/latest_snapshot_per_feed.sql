-- Newest load per snapshot feed.
SELECT 'printings' AS "table", max(_loaded_at) AS latest_loaded_at,
       count(DISTINCT CASE WHEN _loaded_at = (SELECT max(_loaded_at) FROM printings) THEN id END) AS records,
       count(DISTINCT _loaded_at) AS loads
FROM printings
UNION ALL
SELECT 'combo_cards' AS "table", max(_loaded_at) AS latest_loaded_at,
       count(DISTINCT CASE WHEN _loaded_at = (SELECT max(_loaded_at) FROM combo_cards) THEN id END) AS records,
       count(DISTINCT _loaded_at) AS loads
FROM combo_cards
UNION ALL
SELECT 'variants' AS "table", max(_loaded_at) AS latest_loaded_at,
       count(DISTINCT CASE WHEN _loaded_at = (SELECT max(_loaded_at) FROM variants) THEN id END) AS records,
       count(DISTINCT _loaded_at) AS loads
FROM variants
UNION ALL
SELECT 'features' AS "table", max(_loaded_at) AS latest_loaded_at,
       count(DISTINCT CASE WHEN _loaded_at = (SELECT max(_loaded_at) FROM features) THEN id END) AS records,
       count(DISTINCT _loaded_at) AS loads
FROM features
