-- First and last game time, games and platforms per player over the current documents.
WITH current_docs AS (
    SELECT match_ref, body
    FROM (
        SELECT match_ref, body, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs WHERE http_status = 200 AND body IS NOT NULL
    )
    WHERE rn = 1
), rows AS (
    SELECT match_ref, body.info.gameCreation AS created, body.info.platformId AS platform,
           unnest(body.info.participants).puuid AS puuid
    FROM current_docs
    WHERE body.info.gameCreation IS NOT NULL
)
SELECT puuid, epoch_ms(min(created)) AS first_game, epoch_ms(max(created)) AS last_game,
       CAST(count(DISTINCT match_ref) AS BIGINT) AS games, CAST(count(DISTINCT platform) AS BIGINT) AS platforms
FROM rows
WHERE puuid IS NOT NULL
GROUP BY puuid
