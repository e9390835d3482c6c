WITH shares AS (
    SELECT *,
        n_now / size_now AS p,
        n_before / size_before AS q,
        (n_now + n_before) / (size_now + size_before) AS pooled
    FROM fact_value_pairs
    WHERE NOT is_numeric
)
SELECT
    granularity, window_start, slice_key, slice_value, column_name, prev_window_start,
    sum(abs(p - q)) / 2 AS tv_distance,
    sum(
        if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)
    ) / 2 AS js_divergence,
    sum((greatest(p, 1e-6) - greatest(q, 1e-6)) * ln(greatest(p, 1e-6) / greatest(q, 1e-6))) AS psi,
    sum(
        pow(n_now - pooled * size_now, 2) / (pooled * size_now)
        + pow(n_before - pooled * size_before, 2) / (pooled * size_before)
    ) AS chi_square
FROM shares
GROUP BY ALL
