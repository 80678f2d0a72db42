-- Games, mean and lower-median length and remakes per platform and queue.
WITH current_docs AS (
    SELECT body.info AS info
    FROM (
        SELECT body, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs WHERE http_status = 200 AND body IS NOT NULL
    )
    WHERE rn = 1
)
SELECT info.platformId AS platform, info.queueId AS queueId,
       CAST(count(*) AS BIGINT) AS games,
       avg(info.gameDuration / 60.0) AS avg_minutes,
       quantile_disc(info.gameDuration, 0.5) / 60.0 AS median_minutes,
       CAST(count(*) FILTER (WHERE info.gameDuration < 300) AS BIGINT) AS remakes
FROM current_docs
WHERE info IS NOT NULL AND info.gameDuration IS NOT NULL
GROUP BY ALL
