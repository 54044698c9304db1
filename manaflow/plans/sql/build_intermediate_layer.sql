-- Rows per intermediate table.
SELECT 'int_unified_cards' AS "table", (SELECT count(*) FROM (SELECT oracle_id FROM printings WHERE oracle_id IS NOT NULL UNION SELECT oracleid FROM combo_cards WHERE oracleid IS NOT NULL)) AS rows
UNION ALL
SELECT 'int_card_legalities' AS "table", (SELECT count(*) FROM (SELECT oracle_id FROM printings WHERE oracle_id IS NOT NULL UNION SELECT oracleid FROM combo_cards WHERE oracleid IS NOT NULL)) AS rows
UNION ALL
SELECT 'int_price_analysis' AS "table", (SELECT count(*) FROM (SELECT oracle_id FROM printings WHERE oracle_id IS NOT NULL UNION SELECT oracleid FROM combo_cards WHERE oracleid IS NOT NULL)) AS rows
UNION ALL
SELECT 'int_combo_enrichment' AS "table", (SELECT count(DISTINCT id) FROM variants) AS rows
