-- Cheapest USD price per card and load, summarized over loads.
WITH m AS (
    SELECT oracle_id, _loaded_at, min(CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2))) AS min_usd
    FROM printings WHERE oracle_id IS NOT NULL GROUP BY 1, 2 HAVING min(CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2))) IS NOT NULL
)
SELECT oracle_id, CAST(count(*) AS INTEGER) AS priced_loads, avg(CAST(min_usd AS DOUBLE)) AS mean_min_usd,
       stddev_samp(CAST(min_usd AS DOUBLE)) AS stddev_min_usd
FROM m GROUP BY oracle_id
