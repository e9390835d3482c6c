WITH dates AS (
    SELECT registration_date AS raw_text, count(*) AS occurrences, regexp_extract(
        registration_date,
        '^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)'
        || '(?:[ T](\d\d?)(?::(\d\d?)(?::(\d\d?(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?)?)?)?)?)?\s*$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'zone']
    ) AS p
    FROM raw_customers
    GROUP BY registration_date
)
SELECT raw_text, occurrences, if(p.h = '24', NULL, try(
    make_timestamp(
        p.y::INT, coalesce(nullif(p.mo, '')::INT, 1), coalesce(nullif(p.d, '')::INT, 1),
        ('0' || p.h)::INT, ('0' || p.mi)::INT, ('0' || p.s)::DOUBLE
    ) - (if(p.zone IN ('', 'Z'), '00:00', ltrim(p.zone, '+')) || ':00')::INTERVAL
)) AS parsed
FROM dates
