-- Each text with one layer of garbling undone, if its bytes read as UTF-8.
SELECT
    raw,
    regexp_matches(raw, '[ÃÂ]|â[€‚]') AS detected,
    try(decode(unhex(array_to_string([
        CASE
            WHEN unicode(c) < 256 THEN printf('%02x', unicode(c))
            -- The signs of Windows-1252 from 0x80 on, with a dot for each undefined byte.
            ELSE coalesce(hex(127 + nullif(instr('€.‚ƒ„…†‡ˆ‰Š‹Œ.Ž..‘’“”•–—˜™š›œ.žŸ', c), 0)), 'ff')
        END
        FOR c IN string_split(raw, '')
    ], '')))) AS reread,
    if(detected, coalesce(reread, raw), raw) AS repaired
FROM texts_to_repair
