WITH outcomes AS (
    SELECT order_id, (arg_max(order_status, change_id) = 'Devolución')::INTEGER AS outcome
    FROM app_order_changes
    WHERE order_status IS NOT NULL AND change_op <> 'delete'
    GROUP BY order_id
), relabelled AS (
    SELECT *, coalesce(outcome, label) AS truth
    FROM windowed_scorings
    LEFT JOIN outcomes USING (order_id)
)
SELECT
    granularity, window_start, model_id,
    count(*) FILTER (prediction_label = 1 AND truth = 1) AS tp,
    count(*) FILTER (prediction_label = 1 AND truth = 0) AS fp,
    count(*) FILTER (prediction_label = 0 AND truth = 0) AS tn,
    count(*) FILTER (prediction_label = 0 AND truth = 1) AS fn,
    count(*) - tp - fp - tn - fn AS unjudged,
    (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
    tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    count(*) FILTER (label IS NULL AND truth IS NOT NULL) AS labels_added,
    count(*) FILTER (label <> truth) AS labels_changed
FROM relabelled
GROUP BY granularity, window_start, model_id
