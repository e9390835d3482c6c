WITH numbers AS (
    SELECT *, value::DOUBLE AS x, if(x IS NULL, 0, n_now) AS a, if(x IS NULL, 0, n_before) AS b
    FROM fact_value_pairs
    WHERE is_numeric
), steps AS (
    SELECT *,
        abs(
            sum(a) OVER rising / nullif(sum(a) OVER pair, 0)
            - sum(b) OVER rising / nullif(sum(b) OVER pair, 0)
        ) AS gap,
        coalesce(lead(x) OVER rising, x) - x AS width
    FROM numbers
    WINDOW pair AS (PARTITION BY granularity, window_start, slice_key, slice_value, column_name),
        rising AS (pair ORDER BY x NULLS FIRST)
)
SELECT
    granularity, window_start, slice_key, slice_value, column_name, prev_window_start,
    size_now - size_before AS count_delta,
    sum((n_now - a) / size_now - (n_before - b) / size_before) AS null_rate_delta,
    sum(a * x) / nullif(sum(a), 0) - sum(b * x) / nullif(sum(b), 0) AS mean_delta,
    max(gap) AS ks,
    sum(gap * width) AS wasserstein
FROM steps
GROUP BY ALL
