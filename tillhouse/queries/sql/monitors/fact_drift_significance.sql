WITH counts AS (
    SELECT
        struct_pack(granularity, slice_key, slice_value, column_name) AS series,
        window_start AS seen_in,
        ordered,
        if(ordered, NULL, value) AS category,
        CASE
            WHEN is_numeric THEN try_cast(value AS DOUBLE)
            WHEN ordered THEN epoch(try_cast(value AS TIMESTAMP)) - epoch(window_start)
        END AS x,
        count(*) AS n
    FROM (SELECT *, is_numeric OR column_name = 'order_timestamp' AS ordered FROM fact_values)
    GROUP BY series, seen_in, ordered, category, x
), pairs AS (
    SELECT
        series, seen_in AS window_start,
        lag(seen_in) OVER (PARTITION BY series ORDER BY seen_in) AS prev_window_start
    FROM (SELECT DISTINCT series, seen_in FROM counts)
), paired AS (
    SELECT
        series, window_start, prev_window_start, ordered, category, x,
        sum(if(seen_in = window_start AND (x IS NOT NULL OR NOT ordered), n, 0))::DOUBLE AS a,
        sum(if(seen_in < window_start AND (x IS NOT NULL OR NOT ordered), n, 0))::DOUBLE AS b
    FROM (SELECT *, unnest([window_start, prev_window_start]) AS seen_in FROM pairs)
    JOIN counts USING (series, seen_in)
    WHERE prev_window_start IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *,
        nullif(sum(a) OVER pair, 0) AS n, nullif(sum(b) OVER pair, 0) AS m,
        sum(a) OVER rising AS a_so_far, sum(b) OVER rising AS b_so_far
    FROM paired
    WINDOW pair AS (PARTITION BY series, window_start), rising AS (pair ORDER BY x)
), tested AS (
    SELECT
        series, window_start, prev_window_start, ordered,
        if(ordered, max(abs(a_so_far / n - b_so_far / m)), sum(abs(a / n - b / m)) / 2) AS distance,
        if(
            ordered,
            distance * max(sqrt(n * m / (n + m))),
            sum(pow(a * m - b * n, 2) / (n * m * nullif(a + b, 0)))
        ) AS statistic,
        if(ordered, NULL, count(*) - 1) AS freedom
    FROM shares
    GROUP BY series, window_start, prev_window_start, ordered
)
SELECT
    series.granularity, window_start, series.slice_key, series.slice_value, series.column_name,
    prev_window_start, if(ordered, 'ks', 'chi_square') AS test, distance, statistic,
    freedom AS degrees_of_freedom,
    CASE
        WHEN statistic < 0.1 AND ordered OR statistic = 0 THEN 1
        WHEN ordered THEN 2 * list_sum(
            [pow(-1, k - 1) * exp(-2 * pow(k * statistic, 2)) FOR k IN range(1, 60)]
        )
        -- The power series of the lower incomplete gamma function.
        ELSE 1 - list_sum([
            exp((freedom / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(freedom / 2 + k + 1))
            FOR k IN range(ceil(statistic)::BIGINT + 60)
        ])
    END AS p_value
FROM tested
