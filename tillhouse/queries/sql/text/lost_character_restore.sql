WITH words AS (
    SELECT unnest(regexp_split_to_array(s_item_name, '[ \t-\r]+')) AS word, s_item_name AS name
    FROM raw_orders
), vocabulary AS (
    SELECT word, count(*) AS n
    FROM words
    WHERE NOT regexp_matches(name, '[ÃÂ\x{FFFD}]|â[€‚]')
    GROUP BY word
), damaged AS (
    SELECT word AS damaged_word, count(*) AS occurrences
    FROM words
    WHERE contains(word, chr(65533))
    GROUP BY word
)
SELECT
    damaged_word, occurrences, count(word) AS candidates,
    first(word ORDER BY n DESC, word) AS suggestion
FROM damaged
LEFT JOIN vocabulary ON length(word) = length(damaged_word)
    AND regexp_full_match(word, replace(regexp_escape(damaged_word), chr(65533), '[^\x00-\x7F]'))
GROUP BY ALL
