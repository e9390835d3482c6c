WITH split AS (
    SELECT
        doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place
    FROM windows
    WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
), tested AS (
    SELECT
        doc_id, source,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        concat_ws(
            ',',
            if(n_words < 50, 'too_short', NULL),
            if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
            if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
            if(10 * n_symbols > n_words, 'symbols', NULL),
            if(2 * len(regexp_extract_all(body, '\p{Lu}{2,}')) > n_words, 'capitals', NULL),
            if(word_chars NOT BETWEEN 2 * n_words AND 20 * n_words, 'word_length', NULL)
        ) AS broken_rules
    FROM split
    LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS n, count(*) FILTER (broken_rules <> '') AS failures
    FROM tested
    WHERE source IS NOT NULL
    GROUP BY source
), prior AS (
    SELECT
        avg(failures / n) AS mean,
        var_samp(failures / n) / nullif(mean * (1 - mean), 0) - avg(1 / n) AS excess,
        if(excess > 0, least(greatest((1 - avg(1 / n)) / excess - 1, 2), 1000), 1000) AS strength
    FROM hosts
), rates AS (
    SELECT source, (failures + mean * strength) / (n + strength) AS rate FROM hosts, prior
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    broken_rules = '' AND coalesce(rate <= 0.5, true) AS kept,
    broken_rules, rate AS host_failure_rate, coalesce(rate > 0.5, false) AS host_rejected
FROM tested
LEFT JOIN rates USING (source)
