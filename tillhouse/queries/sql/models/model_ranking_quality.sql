WITH ranked AS (
    SELECT *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank,
        least(greatest(score, 0.0001), 0.9999)::DOUBLE AS clipped
    FROM judged_scorings
    WINDOW rising AS (PARTITION BY model_id ORDER BY score)
)
SELECT
    model_id, count(*) AS scored, sum(label)::BIGINT AS positives,
    (sum(label * middle_rank) - positives * (positives + 1) / 2)
        / nullif(positives * (scored - positives), 0) AS roc_auc,
    avg(pow(score - label, 2)) AS brier,
    avg(-ln(if(label = 1, clipped, 1 - clipped))) AS log_loss
FROM ranked
GROUP BY model_id
