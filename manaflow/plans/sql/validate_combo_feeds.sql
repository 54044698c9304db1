-- Rule failures on the secondary card and variant feeds.
SELECT 'combo_cards' AS feed, 'missing_oracle_id' AS rule, count(*) FILTER (WHERE oracleid IS NULL) AS rows FROM combo_cards
UNION ALL SELECT 'combo_cards', 'padded_name', count(*) FILTER (WHERE name <> regexp_replace(name, '^\s+|\s+$', '', 'g')) FROM combo_cards
UNION ALL SELECT 'combo_cards', 'bad_identity', count(*) FILTER (WHERE identity IS NULL OR upper(regexp_replace(identity, '^\s+|\s+$', '', 'g')) = '' OR regexp_matches(upper(regexp_replace(identity, '^\s+|\s+$', '', 'g')), '[^WUBRGC]')) FROM combo_cards
UNION ALL SELECT 'combo_cards', 'blank_price', count(*) FILTER (WHERE trim(prices.tcgplayer) = '' OR trim(prices.cardkingdom) = '' OR trim(prices.cardmarket) = '') FROM combo_cards
UNION ALL SELECT 'combo_cards', 'missing_legalities', count(*) FILTER (WHERE legalities IS NULL) FROM combo_cards
UNION ALL SELECT 'combo_cards', 'repeated_row', (SELECT count(*) FROM combo_cards) - (SELECT count(*) FROM (SELECT DISTINCT * FROM combo_cards))
UNION ALL SELECT 'variants', 'empty_members', count(*) FILTER (WHERE "of" IS NULL OR len("of") = 0) FROM variants
UNION ALL SELECT 'variants', 'padded_member', count(*) FILTER (WHERE len(list_filter("of", lambda x: x <> regexp_replace(x, '^\s+|\s+$', '', 'g'))) > 0) FROM variants
UNION ALL SELECT 'variants', 'repeated_member', count(*) FILTER (WHERE len(list_distinct(list_transform("of", lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))))) < len("of")) FROM variants
UNION ALL SELECT 'variants', 'missing_popularity', count(*) FILTER (WHERE popularity IS NULL) FROM variants
UNION ALL SELECT 'variants', 'blank_price', count(*) FILTER (WHERE trim(prices.tcgplayer) = '' OR trim(prices.cardmarket) = '' OR trim(prices.cardkingdom) = '') FROM variants
UNION ALL SELECT 'variants', 'missing_legalities', count(*) FILTER (WHERE legalities IS NULL) FROM variants
UNION ALL SELECT 'variants', 'repeated_row', (SELECT count(*) FROM variants) - (SELECT count(*) FROM (SELECT DISTINCT * FROM variants))
