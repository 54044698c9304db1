-- Member names used by at least one percent of combos (exact counts).
WITH sv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) AS rn FROM variants) WHERE rn = 1),
names AS (SELECT DISTINCT id, lower(trim(n)) AS name FROM (SELECT id, unnest("of") AS n FROM sv))
SELECT name, count(*) AS approx_combos FROM names WHERE name IS NOT NULL
GROUP BY name HAVING count(*) >= 0.01 * (SELECT count(*) FROM sv)
