WITH refreshes AS (
    SELECT unnest([1, 2, 3, 4]) AS refresh_no
), fact_marks AS (
    SELECT *, 'fact_orders' AS table_name
    FROM (
        SELECT
            commit_version AS wave, order_timestamp AS moment,
            if(change_type = 'insert', 1, -1) AS sign, true AS "rows",
            COLUMNS(* EXCLUDE (commit_version, change_type)) IS NULL
        FROM fact_change_feed
    ) UNPIVOT (counts FOR measure IN (COLUMNS(* EXCLUDE (wave, moment, sign))))
), prediction_marks AS (
    SELECT *, 'return_predictions' AS table_name
    FROM (
        SELECT
            wave, order_ts AS moment, 1 AS sign,
            prediction_label = 1 AND label = 1 AS tp, prediction_label = 1 AND label = 0 AS fp,
            prediction_label = 0 AND label = 0 AS tn, prediction_label = 0 AND label = 1 AS fn
        FROM wave_lines o
        JOIN (SELECT DISTINCT order_id, label, prediction_label FROM return_predictions) p
            ON p.order_id = o.order_id
            AND label = (order_status IS NOT DISTINCT FROM 'Devolución')::INTEGER
    ) UNPIVOT (counts FOR measure IN (tp, fp, tn, fn))
), marks AS (
    SELECT
        table_name, wave, sign, measure, counts,
        unnest(['1 hour', '1 day']) AS granularity,
        unnest([date_trunc('hour', moment), date_trunc('day', moment)::TIMESTAMP]) AS window_start
    FROM (FROM fact_marks UNION ALL BY NAME FROM prediction_marks)
    WHERE moment IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'products_silver' AS table_name, 1 AS sign
    FROM (
        SELECT wave, true AS "rows", COLUMNS(* EXCLUDE (wave, price_raw, load_no, fate)) IS NULL
        FROM wave_products
        WHERE fate = 'kept'
    ) UNPIVOT (counts FOR measure IN (COLUMNS(* EXCLUDE (wave))))
    UNION ALL BY NAME
    SELECT 'products_silver' AS table_name, 1 AS wave, unnest([column_name, 'rows']) AS measure
    FROM product_columns
)
SELECT
    refresh_no, table_name, granularity, window_start, measure,
    sum(if(counts, sign, 0))::BIGINT AS value
FROM marks
JOIN refreshes ON wave <= refresh_no
GROUP BY ALL
