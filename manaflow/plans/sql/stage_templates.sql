-- Current record per card requirement template.
WITH records AS (
    SELECT _loaded_at, unnest(results, recursive := true)
    FROM template_pages
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) AS rn
    FROM records
    WHERE id IS NOT NULL
)
SELECT id AS template_id, trim(name) AS template_name, trim(scryfallquery) AS scryfall_query,
       trim(scryfallapi) AS scryfall_api_url, _loaded_at
FROM ranked
WHERE rn = 1
