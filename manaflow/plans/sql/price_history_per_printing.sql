-- USD price per printing and load with the change from the previous load.
WITH st AS (SELECT DISTINCT _loaded_at, id, CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2)) AS usd FROM printings)
SELECT id, _loaded_at, usd, lag(usd) OVER w AS prev_usd, CAST(usd - lag(usd) OVER w AS DECIMAL(19, 2)) AS change
FROM st WINDOW w AS (PARTITION BY id ORDER BY _loaded_at)
