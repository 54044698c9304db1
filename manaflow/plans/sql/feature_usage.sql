-- Distinct combos producing each effect.
WITH sv AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) AS rn FROM variants) WHERE rn = 1
),
sf AS (
    SELECT id AS feature_id, trim(name) AS feature_name
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) AS rn FROM features) WHERE rn = 1
),
produced AS (
    SELECT DISTINCT variant_id, x.feature_id AS feature_id
    FROM (SELECT id AS variant_id, unnest(produces) AS x FROM sv)
    WHERE x.feature_id IS NOT NULL
)
SELECT p.feature_id, sf.feature_name, count(*) AS combos
FROM produced p LEFT JOIN sf ON sf.feature_id = p.feature_id
GROUP BY 1, 2
