WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), listed AS (
    SELECT doc_id, list_sort([
        coalesce(array_to_string(words[n : n + 4], ' '), '')
        FOR n IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingles
    FROM split
), held AS (
    SELECT doc_id, len(own) AS size, unnest(own) AS shingle
    FROM (SELECT doc_id, list_distinct(shingles) AS own FROM listed)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM held a
    JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT
    doc_id,
    (SELECT min(other) FROM reached WHERE doc_id = listed.doc_id) AS class_id,
    (SELECT count(*) - 1 FROM links WHERE doc_id = listed.doc_id) AS n_links,
    count(*) OVER (PARTITION BY shingles) - 1 AS n_copies
FROM listed
