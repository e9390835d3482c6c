WITH RECURSIVE peeled(raw_name, occurrences, repaired, layers) AS (
    SELECT s_item_name, count(*), s_item_name, 0 FROM raw_orders GROUP BY s_item_name
    UNION ALL
    SELECT raw_name, occurrences, try(decode(unhex(array_to_string([
        CASE
            WHEN unicode(c) < 256 THEN printf('%02x', unicode(c))
            -- The signs of Windows-1252 from 0x80 on, with a dot for each undefined byte.
            ELSE coalesce(hex(127 + nullif(instr('€.‚ƒ„…†‡ˆ‰Š‹Œ.Ž..‘’“”•–—˜™š›œ.žŸ', c), 0)), 'ff')
        END
        FOR c IN string_split(repaired, '')
    ], '')))), layers + 1
    FROM peeled
    WHERE regexp_matches(repaired, '[ÃÂ]|â[€‚]')
)
SELECT DISTINCT ON (raw_name) *, regexp_matches(repaired, '[ÃÂ]|â[€‚]') AS still_garbled
FROM peeled
WHERE repaired IS NOT NULL
ORDER BY layers DESC
