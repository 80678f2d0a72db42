-- Discovered refs of the 20 seed players paired with their current document.
WITH seeds AS (
    SELECT puuid FROM players ORDER BY leaderboardRank ASC NULLS FIRST, puuid LIMIT 20
), latest AS (
    SELECT puuid, body FROM (
        SELECT h.puuid, h.body,
               row_number() OVER (PARTITION BY h.puuid ORDER BY h.fetched_at DESC, h.fetch_id DESC) AS rn
        FROM match_histories h JOIN seeds s ON h.puuid = s.puuid
        WHERE h.http_status = 200 AND h.body IS NOT NULL
    ) WHERE rn = 1
), refs AS (
    SELECT DISTINCT unnest(body[1:10]) AS match_ref FROM latest
), docs AS (
    SELECT d.match_ref, d.fetch_id, d.fetched_at, d.body,
           row_number() OVER (PARTITION BY d.match_ref ORDER BY d.fetched_at DESC, d.fetch_id DESC) AS rn
    FROM match_docs d JOIN refs r ON r.match_ref = d.match_ref
    WHERE d.http_status = 200 AND d.body IS NOT NULL
)
SELECT match_ref, fetch_id, fetched_at, body.info.gameId AS gameId,
       CAST(len(body.info.participants) AS INTEGER) AS participants
FROM docs
WHERE rn = 1
