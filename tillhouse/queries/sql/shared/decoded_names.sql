-- Names with their HTML entities decoded.
SELECT
    raw,
    replace(replace(replace(raw, '&amp;', '&'), '&aacute;', 'á'), '&eacute;', 'é') AS decoded
FROM names_to_clean
