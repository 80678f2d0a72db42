-- Every distinct successful history fetch as flat (player, position, ref) rows.
WITH fetches AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, puuid, fetched_at, start, body
    FROM match_histories
    WHERE http_status = 200 AND body IS NOT NULL AND len(body) > 0
)
SELECT fetch_id, puuid, fetched_at,
       CAST(start + unnest(generate_series(0, len(body) - 1)) AS INTEGER) AS pos,
       unnest(body) AS match_ref
FROM fetches
