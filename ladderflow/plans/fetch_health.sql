-- Requests, null bodies and deliveries per landed source, UTC day and status.
WITH deliveries AS (
    SELECT 'ladder' AS source, fetch_id, fetched_at, http_status, body IS NULL AS null_body FROM ladder_pages
    UNION ALL
    SELECT 'history', fetch_id, fetched_at, http_status, body IS NULL FROM match_histories
    UNION ALL
    SELECT 'match', fetch_id, fetched_at, http_status, body IS NULL FROM match_docs
    UNION ALL
    SELECT 'summoner', fetch_id, fetched_at, http_status, body IS NULL FROM summoner_docs
), requests AS (
    SELECT source, fetch_id, any_value(fetched_at) AS fetched_at, any_value(http_status) AS http_status,
           bool_or(null_body) AS null_body, count(*) AS deliveries
    FROM deliveries
    GROUP BY source, fetch_id
)
SELECT source, CAST(timezone('UTC', fetched_at) AS DATE) AS day, http_status,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE null_body) AS BIGINT) AS null_bodies,
       CAST(sum(deliveries) AS BIGINT) AS deliveries
FROM requests
GROUP BY ALL
