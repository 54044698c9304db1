-- Existence and row count of each raw table.
SELECT 'printings' AS "table", true AS present, count(*) AS rows FROM printings
UNION ALL
SELECT 'combo_cards' AS "table", true AS present, count(*) AS rows FROM combo_cards
UNION ALL
SELECT 'variants' AS "table", true AS present, count(*) AS rows FROM variants
UNION ALL
SELECT 'features' AS "table", true AS present, count(*) AS rows FROM features
UNION ALL
SELECT 'template_pages' AS "table", true AS present, count(*) AS rows FROM template_pages
UNION ALL
SELECT 'missing_feed', false, 0
