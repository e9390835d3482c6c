-- The logged scorings that have both a score and a known label.
SELECT model_id, label, prediction_score AS score
FROM scoring_log
WHERE label IN (0, 1) AND prediction_score IS NOT NULL
