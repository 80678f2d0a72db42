-- Per seed player: freshness of its latest history, listed refs with documents, and stored rows.
WITH seeds AS (
    SELECT puuid, leaderboardRank FROM players ORDER BY leaderboardRank ASC NULLS FIRST, puuid LIMIT 20
), latest AS (
    SELECT puuid, fetched_at, body FROM (
        SELECT h.puuid, h.fetched_at, h.body,
               row_number() OVER (PARTITION BY h.puuid ORDER BY h.fetched_at DESC, h.fetch_id DESC) AS rn
        FROM match_histories h JOIN seeds s ON s.puuid = h.puuid
        WHERE h.http_status = 200 AND h.body IS NOT NULL
    ) WHERE rn = 1
), listed AS (
    SELECT DISTINCT puuid, unnest(body[1:10]) AS match_ref FROM latest
), fetched AS (
    SELECT DISTINCT match_ref FROM match_docs WHERE http_status = 200 AND body IS NOT NULL
)
SELECT s.puuid, s.leaderboardRank, l.fetched_at AS last_history,
       CAST((SELECT count(*) FROM listed x WHERE x.puuid = s.puuid) AS BIGINT) AS listed,
       CAST((SELECT count(*) FROM listed x JOIN fetched f ON f.match_ref = x.match_ref WHERE x.puuid = s.puuid) AS BIGINT) AS fetched,
       CAST((SELECT count(*) FROM participant_stats p WHERE p.puuid = s.puuid) AS BIGINT) AS stored
FROM seeds s LEFT JOIN latest l ON l.puuid = s.puuid
