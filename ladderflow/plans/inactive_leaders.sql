-- Stored leaderboard players whose latest game is more than seven days before the latest game played, or who have none.
WITH current_docs AS (
    SELECT body FROM (
        SELECT body, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs WHERE http_status = 200 AND body IS NOT NULL
    ) WHERE rn = 1
), rows AS (
    SELECT body.info.gameCreation AS created, unnest(body.info.participants).puuid AS puuid
    FROM current_docs WHERE body.info.gameCreation IS NOT NULL
), last AS (
    SELECT puuid, max(created) AS last FROM rows WHERE puuid IS NOT NULL GROUP BY puuid
), latest AS (
    SELECT max(created) AS latest FROM rows WHERE puuid IS NOT NULL
)
SELECT p.puuid, p.leaderboardRank, epoch_ms(l.last) AS last_game,
       ((SELECT latest FROM latest) - l.last) / 86400000.0 AS idle_days
FROM players p LEFT JOIN last l ON l.puuid = p.puuid
WHERE l.last IS NULL OR ((SELECT latest FROM latest) - l.last) / 86400000.0 > 7
