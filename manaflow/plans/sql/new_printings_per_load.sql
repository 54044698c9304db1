-- Printings seen for the first time, per load and set.
WITH f AS (SELECT id, min(_loaded_at) AS first FROM printings GROUP BY id)
SELECT f.first AS _loaded_at, p."set", count(DISTINCT f.id) AS new_printings
FROM f JOIN printings p ON p.id = f.id AND p._loaded_at = f.first
GROUP BY 1, 2
