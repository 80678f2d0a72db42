-- Refs listed by a successful history that still lack a successful document fetch.
WITH listed AS (
    SELECT match_ref, CAST(count(DISTINCT fetch_id) AS BIGINT) AS listed, min(fetched_at) AS first_listed
    FROM (SELECT fetch_id, fetched_at, unnest(body) AS match_ref
          FROM match_histories WHERE http_status = 200 AND body IS NOT NULL)
    GROUP BY match_ref
), done AS (
    SELECT DISTINCT match_ref FROM match_docs WHERE http_status = 200 AND body IS NOT NULL
), attempts AS (
    SELECT match_ref, CAST(count(DISTINCT fetch_id) AS BIGINT) AS attempts,
           arg_max(http_status, (fetched_at, fetch_id)) AS last_status
    FROM match_docs
    GROUP BY match_ref
)
SELECT l.match_ref, l.listed, l.first_listed, coalesce(a.attempts, 0) AS attempts, a.last_status
FROM listed l
LEFT JOIN attempts a ON a.match_ref = l.match_ref
WHERE l.match_ref NOT IN (SELECT match_ref FROM done)
