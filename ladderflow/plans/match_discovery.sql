-- Distinct refs among the newest 10 ids of the 20 seed players' latest histories.
WITH seeds AS (
    SELECT puuid FROM players ORDER BY leaderboardRank ASC NULLS FIRST, puuid LIMIT 20
), latest AS (
    SELECT puuid, body
    FROM (
        SELECT h.puuid, h.body,
               row_number() OVER (PARTITION BY h.puuid ORDER BY h.fetched_at DESC, h.fetch_id DESC) AS rn
        FROM match_histories h JOIN seeds s ON h.puuid = s.puuid
        WHERE h.http_status = 200 AND h.body IS NOT NULL
    )
    WHERE rn = 1
), refs AS (
    SELECT puuid, unnest(body[1:10]) AS match_ref FROM latest
)
SELECT match_ref, CAST(count(DISTINCT puuid) AS BIGINT) AS seed_count
FROM refs
GROUP BY match_ref
