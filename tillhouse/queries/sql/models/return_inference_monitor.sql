SELECT
    granularity, window_start, model_id,
    count(*) FILTER (prediction_label = 1 AND label = 1) AS tp,
    count(*) FILTER (prediction_label = 1 AND label = 0) AS fp,
    count(*) FILTER (prediction_label = 0 AND label = 0) AS tn,
    count(*) FILTER (prediction_label = 0 AND label = 1) AS fn,
    (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
    tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM windowed_predictions
GROUP BY granularity, window_start, model_id
