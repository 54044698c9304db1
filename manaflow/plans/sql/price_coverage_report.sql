-- Priced printings per load and source.
WITH r AS (
    SELECT _loaded_at, id, any_value(prices) AS prices FROM printings GROUP BY 1, 2
)
SELECT _loaded_at, 'usd' AS source, count(*) AS printings,
       count(*) FILTER (WHERE nullif(trim(prices.usd), '') IS NOT NULL) AS priced,
       count(*) FILTER (WHERE nullif(trim(prices.usd), '') IS NOT NULL) / count(*) AS share
FROM r GROUP BY _loaded_at
UNION ALL
SELECT _loaded_at, 'usd_foil' AS source, count(*) AS printings,
       count(*) FILTER (WHERE nullif(trim(prices.usd_foil), '') IS NOT NULL) AS priced,
       count(*) FILTER (WHERE nullif(trim(prices.usd_foil), '') IS NOT NULL) / count(*) AS share
FROM r GROUP BY _loaded_at
UNION ALL
SELECT _loaded_at, 'usd_etched' AS source, count(*) AS printings,
       count(*) FILTER (WHERE nullif(trim(prices.usd_etched), '') IS NOT NULL) AS priced,
       count(*) FILTER (WHERE nullif(trim(prices.usd_etched), '') IS NOT NULL) / count(*) AS share
FROM r GROUP BY _loaded_at
UNION ALL
SELECT _loaded_at, 'eur' AS source, count(*) AS printings,
       count(*) FILTER (WHERE nullif(trim(prices.eur), '') IS NOT NULL) AS priced,
       count(*) FILTER (WHERE nullif(trim(prices.eur), '') IS NOT NULL) / count(*) AS share
FROM r GROUP BY _loaded_at
UNION ALL
SELECT _loaded_at, 'eur_foil' AS source, count(*) AS printings,
       count(*) FILTER (WHERE nullif(trim(prices.eur_foil), '') IS NOT NULL) AS priced,
       count(*) FILTER (WHERE nullif(trim(prices.eur_foil), '') IS NOT NULL) / count(*) AS share
FROM r GROUP BY _loaded_at
UNION ALL
SELECT _loaded_at, 'tix' AS source, count(*) AS printings,
       count(*) FILTER (WHERE nullif(trim(prices.tix), '') IS NOT NULL) AS priced,
       count(*) FILTER (WHERE nullif(trim(prices.tix), '') IS NOT NULL) / count(*) AS share
FROM r GROUP BY _loaded_at
