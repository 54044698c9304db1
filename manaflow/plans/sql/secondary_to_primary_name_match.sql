-- Secondary cards unknown to the primary feed matched by normalized name.
WITH pc AS (
    SELECT oracle_id, name AS card_name
    FROM (SELECT *, row_number() OVER (PARTITION BY oracle_id ORDER BY released_at DESC NULLS FIRST, _loaded_at DESC, id)
          AS rn FROM printings WHERE oracle_id IS NOT NULL)
    WHERE rn = 1
),
newest AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) AS rn FROM combo_cards),
cand AS (
    SELECT id AS cs_card_id, lower(regexp_replace(regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k
    FROM newest WHERE rn = 1 AND (oracleid IS NULL OR oracleid NOT IN (SELECT oracle_id FROM pc))
),
pn AS (SELECT lower(regexp_replace(regexp_replace(nfc_normalize(card_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k, count(*) AS matches, min(oracle_id) AS only_id FROM pc GROUP BY 1)
SELECT cs_card_id, CAST(coalesce(matches, 0) AS INTEGER) AS matches,
       CASE WHEN matches = 1 THEN only_id END AS matched_oracle_id
FROM cand LEFT JOIN pn ON pn.k = cand.k
