-- Twenty biggest USD risers and fallers between the two newest loads.
WITH two AS (SELECT DISTINCT _loaded_at FROM printings ORDER BY _loaded_at DESC LIMIT 2),
n AS (SELECT DISTINCT id, name, CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2)) AS usd FROM printings WHERE _loaded_at = (SELECT max(_loaded_at) FROM two)),
o AS (SELECT DISTINCT id, CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2)) AS usd FROM printings WHERE _loaded_at = (SELECT min(_loaded_at) FROM two)),
c AS (
    SELECT n.id, n.name, o.usd AS old_usd, n.usd AS new_usd,
           CAST(CAST(round(n.usd * 100) AS BIGINT) - CAST(round(o.usd * 100) AS BIGINT) AS DOUBLE) * 100
               / CAST(round(o.usd * 100) AS BIGINT) AS pct_change
    FROM n JOIN o ON o.id = n.id
    WHERE n.usd > 0 AND o.usd > 0
)
SELECT 'up' AS direction, CAST(row_number() OVER (ORDER BY pct_change DESC, id ASC) AS INTEGER) AS rank,
       id, name, old_usd, new_usd, pct_change
FROM c WHERE pct_change > 0 QUALIFY rank <= 20
UNION ALL
SELECT 'down', CAST(row_number() OVER (ORDER BY pct_change ASC, id ASC) AS INTEGER),
       id, name, old_usd, new_usd, pct_change
FROM c WHERE pct_change < 0 QUALIFY row_number() OVER (ORDER BY pct_change ASC, id ASC) <= 20
