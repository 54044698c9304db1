-- Format status changes between a printing's consecutive loads.
WITH st AS (
    SELECT DISTINCT _loaded_at, id,
           lower(nullif(trim(legalities.brawl), '')) AS brawl,
           lower(nullif(trim(legalities.predh), '')) AS predh,
           lower(nullif(trim(legalities.legacy), '')) AS legacy,
           lower(nullif(trim(legalities.modern), '')) AS modern,
           lower(nullif(trim(legalities.pauper), '')) AS pauper,
           lower(nullif(trim(legalities.pioneer), '')) AS pioneer,
           lower(nullif(trim(legalities.vintage), '')) AS vintage,
           lower(nullif(trim(legalities.standard), '')) AS standard,
           lower(nullif(trim(legalities.commander), '')) AS commander,
           lower(nullif(trim(legalities.premodern), '')) AS premodern,
           lower(nullif(trim(legalities.oathbreaker), '')) AS oathbreaker,
           lower(nullif(trim(legalities.paupercommander), '')) AS paupercommander
    FROM printings
),
w AS (
    SELECT *, lag(_loaded_at) OVER win AS prev_ts,
           lag(brawl) OVER win AS p_brawl,
           lag(predh) OVER win AS p_predh,
           lag(legacy) OVER win AS p_legacy,
           lag(modern) OVER win AS p_modern,
           lag(pauper) OVER win AS p_pauper,
           lag(pioneer) OVER win AS p_pioneer,
           lag(vintage) OVER win AS p_vintage,
           lag(standard) OVER win AS p_standard,
           lag(commander) OVER win AS p_commander,
           lag(premodern) OVER win AS p_premodern,
           lag(oathbreaker) OVER win AS p_oathbreaker,
           lag(paupercommander) OVER win AS p_paupercommander
    FROM st WINDOW win AS (PARTITION BY id ORDER BY _loaded_at)
)
SELECT id, 'brawl' AS format, _loaded_at, p_brawl AS old_status, brawl AS new_status FROM w WHERE prev_ts IS NOT NULL AND brawl IS DISTINCT FROM p_brawl
UNION ALL
SELECT id, 'predh' AS format, _loaded_at, p_predh AS old_status, predh AS new_status FROM w WHERE prev_ts IS NOT NULL AND predh IS DISTINCT FROM p_predh
UNION ALL
SELECT id, 'legacy' AS format, _loaded_at, p_legacy AS old_status, legacy AS new_status FROM w WHERE prev_ts IS NOT NULL AND legacy IS DISTINCT FROM p_legacy
UNION ALL
SELECT id, 'modern' AS format, _loaded_at, p_modern AS old_status, modern AS new_status FROM w WHERE prev_ts IS NOT NULL AND modern IS DISTINCT FROM p_modern
UNION ALL
SELECT id, 'pauper' AS format, _loaded_at, p_pauper AS old_status, pauper AS new_status FROM w WHERE prev_ts IS NOT NULL AND pauper IS DISTINCT FROM p_pauper
UNION ALL
SELECT id, 'pioneer' AS format, _loaded_at, p_pioneer AS old_status, pioneer AS new_status FROM w WHERE prev_ts IS NOT NULL AND pioneer IS DISTINCT FROM p_pioneer
UNION ALL
SELECT id, 'vintage' AS format, _loaded_at, p_vintage AS old_status, vintage AS new_status FROM w WHERE prev_ts IS NOT NULL AND vintage IS DISTINCT FROM p_vintage
UNION ALL
SELECT id, 'standard' AS format, _loaded_at, p_standard AS old_status, standard AS new_status FROM w WHERE prev_ts IS NOT NULL AND standard IS DISTINCT FROM p_standard
UNION ALL
SELECT id, 'commander' AS format, _loaded_at, p_commander AS old_status, commander AS new_status FROM w WHERE prev_ts IS NOT NULL AND commander IS DISTINCT FROM p_commander
UNION ALL
SELECT id, 'premodern' AS format, _loaded_at, p_premodern AS old_status, premodern AS new_status FROM w WHERE prev_ts IS NOT NULL AND premodern IS DISTINCT FROM p_premodern
UNION ALL
SELECT id, 'oathbreaker' AS format, _loaded_at, p_oathbreaker AS old_status, oathbreaker AS new_status FROM w WHERE prev_ts IS NOT NULL AND oathbreaker IS DISTINCT FROM p_oathbreaker
UNION ALL
SELECT id, 'paupercommander' AS format, _loaded_at, p_paupercommander AS old_status, paupercommander AS new_status FROM w WHERE prev_ts IS NOT NULL AND paupercommander IS DISTINCT FROM p_paupercommander
