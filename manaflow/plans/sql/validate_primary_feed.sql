-- Rule failures on raw printings.
SELECT 'missing_oracle_id' AS rule, count(*) FILTER (WHERE oracle_id IS NULL) AS rows FROM printings
UNION ALL SELECT 'blank_price', count(*) FILTER (WHERE (trim(prices.usd) = '' OR trim(prices.usd_foil) = '' OR trim(prices.usd_etched) = '' OR trim(prices.eur) = '' OR trim(prices.eur_foil) = '' OR trim(prices.tix) = '')) FROM printings
UNION ALL SELECT 'bad_price', count(*) FILTER (WHERE ((trim(prices.usd) <> '' AND NOT regexp_full_match(trim(prices.usd), '[0-9]+([.][0-9]+)?')) OR (trim(prices.usd_foil) <> '' AND NOT regexp_full_match(trim(prices.usd_foil), '[0-9]+([.][0-9]+)?')) OR (trim(prices.usd_etched) <> '' AND NOT regexp_full_match(trim(prices.usd_etched), '[0-9]+([.][0-9]+)?')) OR (trim(prices.eur) <> '' AND NOT regexp_full_match(trim(prices.eur), '[0-9]+([.][0-9]+)?')) OR (trim(prices.eur_foil) <> '' AND NOT regexp_full_match(trim(prices.eur_foil), '[0-9]+([.][0-9]+)?')) OR (trim(prices.tix) <> '' AND NOT regexp_full_match(trim(prices.tix), '[0-9]+([.][0-9]+)?')))) FROM printings
UNION ALL SELECT 'missing_release_date', count(*) FILTER (WHERE released_at IS NULL) FROM printings
UNION ALL SELECT 'bad_release_date', count(*) FILTER (WHERE released_at IS NOT NULL AND try_strptime(released_at, '%Y-%m-%d') IS NULL) FROM printings
UNION ALL SELECT 'unknown_status', count(*) FILTER (WHERE ((legalities.brawl IS NOT NULL AND lower(trim(legalities.brawl)) NOT IN ('legal', 'not_legal', 'banned', 'restricted')) OR (legalities.predh IS NOT NULL AND lower(trim(legalities.predh)) NOT IN ('legal', 'not_legal', 'banned', 'restricted')) OR (legalities.legacy IS NOT NULL AND lower(trim(legalities.legacy)) NOT IN ('legal', 'not_legal', 'banned', 'restricted')) OR (legalities.modern IS NOT NULL AND lower(trim(legalities.modern)) NOT IN ('legal', 'not_legal', 'banned', 'restricted')) OR (legalities.pauper IS NOT NULL AND lower(trim(legalities.pauper)) NOT IN ('legal', 'not_legal', 'banned', 'restricted')) OR (legalities.pioneer IS NOT NULL AND lower(trim(legalities.pioneer)) NOT IN ('legal', 'not_legal', 'banned', 'restricted')) OR (legalities.vintage IS NOT NULL AND lower(trim(legalities.vintage)) NOT IN ('legal', 'not_legal', 'banned', 'restricted')) OR (legalities.standard IS NOT NULL AND lower(trim(legalities.standard)) NOT IN ('legal', 'not_legal', 'banned', 'restricted')) OR (legalities.commander IS NOT NULL AND lower(trim(legalities.commander)) NOT IN ('legal', 'not_legal', 'banned', 'restricted')) OR (legalities.premodern IS NOT NULL AND lower(trim(legalities.premodern)) NOT IN ('legal', 'not_legal', 'banned', 'restricted')) OR (legalities.oathbreaker IS NOT NULL AND lower(trim(legalities.oathbreaker)) NOT IN ('legal', 'not_legal', 'banned', 'restricted')) OR (legalities.paupercommander IS NOT NULL AND lower(trim(legalities.paupercommander)) NOT IN ('legal', 'not_legal', 'banned', 'restricted')))) FROM printings
UNION ALL SELECT 'missing_legalities', count(*) FILTER (WHERE legalities IS NULL) FROM printings
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM printings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM printings))
