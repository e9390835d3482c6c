SELECT
    order_id,
    order_ts,
    'modelo_devolucion_v1' AS model_id,
    (order_status IS NOT DISTINCT FROM 'Devolución')::INTEGER AS label,
    greatest(0.55 * label + 0.0004 * ((id_hash % 1000 + 1000) % 1000) - 0.12, 0)::DECIMAL(19, 4)
        AS prediction_score,
    (prediction_score > 0.5)::INTEGER AS prediction_label
FROM orders_silver
JOIN order_id_hashes USING (order_id)
