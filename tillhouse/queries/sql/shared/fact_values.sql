-- Every value of every fact with a time, as text, once per window and slice that it is in.
WITH sliced AS (
    SELECT
        unnest(['all', 'sales_channel', 'payment_method']) AS slice_key,
        unnest([NULL, sales_channel, payment_method]) AS slice_value,
        order_timestamp AS moment,
        COLUMNS(*)::VARCHAR
    FROM fact_orders
    WHERE order_timestamp IS NOT NULL
)
SELECT
    unnest(['1 hour', '1 day']) AS granularity,
    unnest([date_trunc('hour', moment), date_trunc('day', moment)::TIMESTAMP]) AS window_start,
    slice_key, slice_value, column_name, value,
    column_name IN (
        'quantity', 'unit_price', 'order_amount', 'order_discount', 'member_points', 'product_msrp'
    ) AS is_numeric
FROM sliced UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (COLUMNS(* EXCLUDE (slice_key, slice_value, moment)))
)
