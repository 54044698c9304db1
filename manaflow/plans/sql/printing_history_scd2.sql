-- Validity intervals of each printing's price and commander status.
WITH loads AS (SELECT _loaded_at AS ts, row_number() OVER (ORDER BY _loaded_at) AS idx FROM (SELECT DISTINCT _loaded_at FROM printings)),
st AS (
    SELECT DISTINCT l.idx, p.id, CAST(nullif(trim(prices.usd), '') AS DECIMAL(18, 2)) AS usd, upper(nullif(trim(p.legalities.commander), '')) AS commander
    FROM printings p JOIN loads l ON l.ts = p._loaded_at
),
flagged AS (
    SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                        OR usd IS DISTINCT FROM lag(usd) OVER w OR commander IS DISTINCT FROM lag(commander) OVER w
                   THEN 1 ELSE 0 END AS start
    FROM st WINDOW w AS (PARTITION BY id ORDER BY idx)
),
runs AS (SELECT *, sum(start) OVER (PARTITION BY id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM flagged),
versions AS (
    SELECT id, run, min(idx) AS f, max(idx) AS t, any_value(usd) AS usd, any_value(commander) AS commander
    FROM runs GROUP BY id, run
)
SELECT v.id, lf.ts AS valid_from, lt.ts AS valid_to, v.usd, v.commander
FROM versions v JOIN loads lf ON lf.idx = v.f LEFT JOIN loads lt ON lt.idx = v.t + 1
