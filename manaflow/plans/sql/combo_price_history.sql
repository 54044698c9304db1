-- Listed best price of each combo per load with the change from its previous load.
WITH r AS (
    SELECT DISTINCT id AS variant_id, _loaded_at,
           coalesce(CAST(nullif(trim(prices.tcgplayer), '') AS DECIMAL(18, 2)),
                    CAST(nullif(trim(prices.cardmarket), '') AS DECIMAL(18, 2)),
                    CAST(nullif(trim(prices.cardkingdom), '') AS DECIMAL(18, 2))) AS best_price
    FROM variants
)
SELECT variant_id, _loaded_at, best_price, lag(best_price) OVER w AS prev_best_price,
       CAST(best_price - lag(best_price) OVER w AS DECIMAL(19, 2)) AS change
FROM r WINDOW w AS (PARTITION BY variant_id ORDER BY _loaded_at)
