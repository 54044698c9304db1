-- Inserted, deleted and updated printings between consecutive loads.
WITH loads AS (SELECT _loaded_at AS ts, row_number() OVER (ORDER BY _loaded_at) AS idx FROM (SELECT DISTINCT _loaded_at FROM printings)),
recs AS (
    SELECT DISTINCT l.idx, p.id, struct_pack("id" := "id", "oracle_id" := "oracle_id", "name" := "name", "lang" := "lang", "layout" := "layout", "mana_cost" := "mana_cost", "cmc" := "cmc", "type_line" := "type_line", "oracle_text" := "oracle_text", "power" := "power", "toughness" := "toughness", "loyalty" := "loyalty", "defense" := "defense", "hand_modifier" := "hand_modifier", "life_modifier" := "life_modifier", "colors" := "colors", "color_identity" := "color_identity", "color_indicator" := "color_indicator", "keywords" := "keywords", "legalities" := "legalities", "games" := "games", "reserved" := "reserved", "content_warning" := "content_warning", "digital" := "digital", "promo" := "promo", "reprint" := "reprint", "variation" := "variation", "set" := "set", "set_name" := "set_name", "set_type" := "set_type", "collector_number" := "collector_number", "rarity" := "rarity", "released_at" := "released_at", "image_uris" := "image_uris", "prices" := "prices") AS v
    FROM printings p JOIN loads l ON l.ts = p._loaded_at
),
last AS (SELECT max(idx) AS m FROM loads),
changes AS (
    SELECT c.idx, c.id, 'inserted' AS change FROM recs c
    WHERE c.idx > 1 AND NOT EXISTS (SELECT 1 FROM recs p WHERE p.id = c.id AND p.idx = c.idx - 1)
    UNION ALL
    SELECT p.idx + 1, p.id, 'deleted' FROM recs p, last
    WHERE p.idx < last.m AND NOT EXISTS (SELECT 1 FROM recs c WHERE c.id = p.id AND c.idx = p.idx + 1)
    UNION ALL
    SELECT c.idx, c.id, 'updated' FROM recs c JOIN recs p ON p.id = c.id AND p.idx = c.idx - 1
    WHERE c.v IS DISTINCT FROM p.v
)
SELECT l.ts AS _loaded_at, ch.id, ch.change FROM changes ch JOIN loads l ON l.idx = ch.idx
