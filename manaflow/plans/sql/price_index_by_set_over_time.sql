-- Median USD price per set and load.
WITH st AS (SELECT DISTINCT _loaded_at, id, "set", CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2)) AS usd FROM printings)
SELECT "set", _loaded_at, count(*) AS priced_printings, median(CAST(usd AS DOUBLE)) AS median_usd
FROM st WHERE usd IS NOT NULL GROUP BY 1, 2
