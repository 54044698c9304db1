-- Rows kept per feed and load date after a 30-day window ending 2026-12-21.
SELECT 'printings' AS feed, _partition_date, count(*) AS rows FROM printings WHERE _partition_date >= DATE '2026-11-21' GROUP BY 2
UNION ALL
SELECT 'combo_cards' AS feed, _partition_date, count(*) AS rows FROM combo_cards WHERE _partition_date >= DATE '2026-11-21' GROUP BY 2
UNION ALL
SELECT 'variants' AS feed, _partition_date, count(*) AS rows FROM variants WHERE _partition_date >= DATE '2026-11-21' GROUP BY 2
UNION ALL
SELECT 'features' AS feed, _partition_date, count(*) AS rows FROM features WHERE _partition_date >= DATE '2026-11-21' GROUP BY 2
