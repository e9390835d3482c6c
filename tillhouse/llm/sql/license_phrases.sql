WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, place, CASE word || ' ' || lead(word) OVER w
        WHEN 'apache license' THEN 'apache'
        WHEN 'cc by' THEN 'cc-by'
        WHEN 'mit license' THEN 'mit'
        WHEN 'gnu general' THEN
            if(lead(word, 2) OVER w = 'public' AND lead(word, 3) OVER w = 'license', 'gpl', NULL)
    END AS label
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT
    doc_id, len(words) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split
LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
