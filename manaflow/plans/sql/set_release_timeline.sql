-- Sets of the newest load.
SELECT "set", min(set_name) AS set_name, min(CAST(released_at AS DATE)) AS released,
       count(DISTINCT id) AS printings,
       count(DISTINCT CASE WHEN CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2)) IS NOT NULL THEN id END) AS priced
FROM printings
WHERE _loaded_at = (SELECT max(_loaded_at) FROM printings)
GROUP BY "set"
