WITH outcomes AS (
    SELECT
        model_id, threshold_pct,
        count(*) FILTER (score * 100 > threshold_pct AND label = 1) AS tp,
        count(*) FILTER (score * 100 > threshold_pct AND label = 0) AS fp,
        count(*) FILTER (score * 100 <= threshold_pct AND label = 1) AS fn,
        tp / nullif(tp + fp, 0) AS "precision",
        tp / nullif(tp + fn, 0) AS recall,
        2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM judged_scorings)
    GROUP BY model_id, threshold_pct
)
SELECT *,
    row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC NULLS LAST, threshold_pct) = 1
        AS is_best
FROM outcomes
