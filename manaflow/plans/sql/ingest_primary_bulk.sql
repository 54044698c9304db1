-- Chosen bulk file, status and landed rows per manifest fetch.
WITH chosen AS (
    SELECT fetched_at, arg_min(download_uri, position) FILTER (WHERE type = 'default_cards') AS download_uri
    FROM bulk_manifest GROUP BY fetched_at
),
loads AS (SELECT _loaded_at, count(*) AS rows FROM printings GROUP BY 1),
owner AS (
    SELECT l.rows, (SELECT max(c.fetched_at) FROM chosen c WHERE c.fetched_at <= l._loaded_at) AS fetched_at
    FROM loads l
)
SELECT c.fetched_at, c.download_uri,
       CASE WHEN c.download_uri IS NULL THEN 'missing_file' ELSE 'loaded' END AS status,
       CAST(CASE WHEN c.download_uri IS NULL THEN 0
                 ELSE coalesce((SELECT sum(o.rows) FROM owner o WHERE o.fetched_at = c.fetched_at), 0) END AS BIGINT) AS rows
FROM chosen c
