-- Distinct requests per landed source, 15-minute window of fetch time and status.
WITH requests AS (
    SELECT DISTINCT 'ladder' AS source, fetch_id, fetched_at, http_status FROM ladder_pages
    UNION
    SELECT DISTINCT 'history', fetch_id, fetched_at, http_status FROM match_histories
    UNION
    SELECT DISTINCT 'match', fetch_id, fetched_at, http_status FROM match_docs
    UNION
    SELECT DISTINCT 'summoner', fetch_id, fetched_at, http_status FROM summoner_docs
)
SELECT source, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', fetched_at)) AS window_start, http_status,
       CAST(count(*) AS BIGINT) AS requests
FROM requests
GROUP BY ALL
