SELECT
    wave::BIGINT AS commit_version, 'insert' AS change_type,
    order_id, order_ts, item, quantity, order_amount
FROM wave_lines
