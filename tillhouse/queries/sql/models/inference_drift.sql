WITH windows AS (
    SELECT
        granularity, window_start, model_id, count(*) AS n, avg(label) AS label,
        avg(prediction_label) AS prediction, avg(prediction_score::DOUBLE) AS score,
        list(prediction_score::DOUBLE) FILTER (prediction_score IS NOT NULL) AS scores
    FROM windowed_scorings
    GROUP BY ALL
), pairs AS (
    SELECT w AS a, lag(w) OVER (PARTITION BY granularity, model_id ORDER BY window_start) AS b
    FROM windows w
)
SELECT
    a.granularity, a.window_start, a.model_id, b.window_start AS prev_window_start,
    a.n - b.n AS count_delta, a.label - b.label AS label_delta,
    a.prediction - b.prediction AS prediction_delta, a.score - b.score AS score_delta,
    list_max([
        abs(
            len([s FOR s IN a.scores IF s <= x]) / len(a.scores)
            - len([s FOR s IN b.scores IF s <= x]) / len(b.scores)
        )
        FOR x IN a.scores || b.scores
    ]) AS score_ks
FROM pairs
WHERE b.window_start IS NOT NULL
