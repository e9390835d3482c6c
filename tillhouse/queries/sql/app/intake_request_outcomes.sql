SELECT
    batch_id,
    count(*) AS requests,
    count(*) FILTER (outcome = 'null_key') AS null_key,
    count(*) FILTER (outcome = 'out_of_range') AS out_of_range,
    count(*) FILTER (outcome = 'already_stored') AS already_stored,
    count(*) FILTER (outcome = 'repeated') AS repeated,
    count(*) FILTER (outcome = 'inserted') AS inserted
FROM judged_requests
GROUP BY batch_id
