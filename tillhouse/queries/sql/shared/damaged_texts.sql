-- Each text under each fault class.
SELECT id, text, unnest([0, 1, 2, 3, 4, 5]) AS fault_class, unnest([
    array_to_string([
        -- The signs of Windows-1252 from 0x80 on, with a dot for each undefined byte.
        if(b BETWEEN 128 AND 159,
            replace('€.‚ƒ„…†‡ˆ‰Š‹Œ.Ž..‘’“”•–—˜™š›œ.žŸ'[b - 127], '.', chr(b)), chr(b))
        FOR b IN [('0x' || pair)::INTEGER FOR pair IN regexp_extract_all(hex(encode(text)), '..')]
    ], ''),
    text.replace('&', '&amp;').replace('á', '&aacute;').replace('é', '&eacute;') || ' &amp; Co.',
    'Arom' || chr(65533) || 'tico ' || text,
    '   ' || upper(replace(text, 'ß', 'SS')) || '   ',
    text,
    text
]) AS faulty_name
FROM texts_to_damage
