-- Games started per platform and UTC hour of day, with mean length in minutes.
WITH current_docs AS (
    SELECT body.info AS info
    FROM (
        SELECT body, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs WHERE http_status = 200 AND body IS NOT NULL
    )
    WHERE rn = 1
)
SELECT info.platformId AS platform, CAST(hour(epoch_ms(info.gameCreation)) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS games, avg(info.gameDuration / 60.0) AS avg_minutes
FROM current_docs
WHERE info.gameCreation IS NOT NULL AND info.gameDuration IS NOT NULL AND info.platformId IS NOT NULL
GROUP BY ALL
