-- The catalog loaded into a new table.
SELECT 'mart_card_catalog' AS target, true AS created, (SELECT count(*) FROM (SELECT oracle_id FROM printings WHERE oracle_id IS NOT NULL UNION SELECT oracleid FROM combo_cards WHERE oracleid IS NOT NULL)) AS rows, true AS definition_kept
