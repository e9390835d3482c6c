-- Each name cleaned, with the label of its fault and whether that raises the flag.
SELECT
    n.raw,
    trim(regexp_replace(replace(repaired, chr(65533), ''), '[ \t-\r]+', ' ', 'g'), ' ') AS cleaned,
    CASE
        WHEN contains(n.raw, chr(65533)) THEN 'caracter_reemplazo'
        WHEN regexp_matches(n.raw, '[ÃÂ]|â[€‚]') THEN 'mojibake'
        WHEN regexp_matches(n.raw, '&[a-zA-Z]+;') THEN 'entidad_html'
        WHEN n.raw <> '' AND contains(' ' || n.raw || ' ', '  ') THEN 'espacios'
        ELSE 'limpio'
    END AS issue,
    issue NOT IN ('espacios', 'limpio') OR contains(n.raw, '  ') AS flagged
FROM decoded_names n
LEFT JOIN repairs r ON r.raw = n.decoded
