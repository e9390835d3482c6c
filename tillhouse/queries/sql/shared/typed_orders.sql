-- All raw lines in the clean layout, with a few raw values as `source`.
SELECT
    order_ref AS order_id,
    lower(email) AS email,
    (SELECT order_ts FROM order_time_parse WHERE raw_text = t.order_time) AS order_ts,
    item,
    n.cleaned AS item_name,
    (SELECT as_int FROM number_readings WHERE raw = t.quantity) AS quantity,
    (SELECT as_price FROM number_readings WHERE raw = t.price) AS unit_price,
    (SELECT as_amount FROM number_readings WHERE raw = t.f_order_amount) AS order_amount,
    (SELECT as_amount FROM number_readings WHERE raw = t.f_order_discount) AS order_discount,
    COLUMNS('^s_(market|sales_channel|store_id)$') AS '\1',
    (SELECT repaired FROM repairs WHERE raw = t.s_store_name) AS store_name,
    COLUMNS('^s_(brand_name|payment_method|payment_brand|order_status)$') AS '\1',
    (SELECT repaired FROM repairs WHERE raw = t.s_item_category) AS item_category,
    (SELECT repaired FROM repairs WHERE raw = t.s_item_size) AS item_size,
    (SELECT repaired FROM repairs WHERE raw = t.s_item_color) AS item_color,
    (SELECT repaired FROM repairs WHERE raw = t.s_item_fit) AS item_fit,
    (SELECT repaired FROM repairs WHERE raw = t.s_item_style) AS item_style,
    n.issue AS text_issue_type,
    n.flagged OR regexp_matches(s_item_category, '[ÃÂ]|â[€‚]') AS had_text_issue,
    struct_pack(
        load_no, updatedate, t.quantity, f_order_amount, s_order_id, i_order_total_items
    ) AS source
FROM raw_orders t
JOIN name_readings n ON n.raw IS NOT DISTINCT FROM t.s_item_name
