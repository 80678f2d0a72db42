-- One row per match ref whose current document has a start time.
WITH latest AS (
    SELECT match_ref, last(body.info ORDER BY fetched_at, fetch_id) AS info
    FROM match_docs WHERE http_status = 200 AND body IS NOT NULL
    GROUP BY match_ref
)
SELECT match_ref, info.gameId AS gameId,
       CAST(epoch_ms(info.gameCreation) AS DATE) AS day,
       epoch_ms(info.gameCreation) AS started,
       info.gameDuration AS duration, info.platformId AS platform, info.queueId AS queueId,
       array_to_string(string_split(info.gameVersion, '.')[1:2], '.') AS patch,
       coalesce(len(info.participants), 0) AS players,
       list_filter(info.participants, lambda p: p.win AND p.teamId IS NOT NULL)[1].teamId AS winner
FROM latest
WHERE info.gameCreation IS NOT NULL
