-- Rows and exact repeats per raw table.
SELECT 'printings' AS "table", (SELECT count(*) FROM printings) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM printings)) AS distinct_rows,
       (SELECT count(*) FROM printings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM printings)) AS removed
UNION ALL
SELECT 'combo_cards' AS "table", (SELECT count(*) FROM combo_cards) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM combo_cards)) AS distinct_rows,
       (SELECT count(*) FROM combo_cards) - (SELECT count(*) FROM (SELECT DISTINCT * FROM combo_cards)) AS removed
UNION ALL
SELECT 'variants' AS "table", (SELECT count(*) FROM variants) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM variants)) AS distinct_rows,
       (SELECT count(*) FROM variants) - (SELECT count(*) FROM (SELECT DISTINCT * FROM variants)) AS removed
UNION ALL
SELECT 'features' AS "table", (SELECT count(*) FROM features) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM features)) AS distinct_rows,
       (SELECT count(*) FROM features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM features)) AS removed
UNION ALL
SELECT 'template_pages' AS "table", (SELECT count(*) FROM template_pages) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM template_pages)) AS distinct_rows,
       (SELECT count(*) FROM template_pages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM template_pages)) AS removed
