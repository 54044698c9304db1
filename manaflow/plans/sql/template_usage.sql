-- Distinct combos requiring each template.
WITH sv AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) AS rn FROM variants) WHERE rn = 1
),
records AS (SELECT _loaded_at, unnest(results, recursive := true) FROM template_pages),
st AS (
    SELECT id AS template_id, trim(name) AS template_name
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) AS rn FROM records WHERE id IS NOT NULL)
    WHERE rn = 1
),
required AS (
    SELECT DISTINCT variant_id, x.template_id AS template_id
    FROM (SELECT id AS variant_id, unnest(requires) AS x FROM sv)
    WHERE x.template_id IS NOT NULL
)
SELECT r.template_id, st.template_name, count(*) AS combos
FROM required r LEFT JOIN st ON st.template_id = r.template_id
GROUP BY 1, 2
