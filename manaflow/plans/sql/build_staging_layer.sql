-- Rows per staging table.
SELECT 'stg_primary_cards' AS "table", (SELECT count(DISTINCT oracle_id) FROM printings) AS rows
UNION ALL
SELECT 'stg_secondary_cards' AS "table", (SELECT count(DISTINCT oracleid) FROM combo_cards) AS rows
UNION ALL
SELECT 'stg_variants' AS "table", (SELECT count(DISTINCT id) FROM variants) AS rows
UNION ALL
SELECT 'stg_features' AS "table", (SELECT count(DISTINCT id) FROM features) AS rows
UNION ALL
SELECT 'stg_templates' AS "table", (SELECT count(DISTINCT r.id) FROM (SELECT unnest(results) AS r FROM template_pages)) AS rows
