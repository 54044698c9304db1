-- Rows landed per variant load.
SELECT _loaded_at, count(*) AS rows FROM variants GROUP BY 1
