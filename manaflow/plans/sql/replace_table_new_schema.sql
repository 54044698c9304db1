-- The catalog replacing a table of another schema.
SELECT 'mart_card_catalog' AS target, (SELECT count(*) FROM (SELECT oracle_id FROM printings WHERE oracle_id IS NOT NULL UNION SELECT oracleid FROM combo_cards WHERE oracleid IS NOT NULL)) AS rows, 99 AS columns
