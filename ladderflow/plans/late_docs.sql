-- Document fetches that landed more than 48 hours after their game ended.
WITH fetches AS (
    SELECT DISTINCT fetch_id, match_ref, fetched_at,
           coalesce(body.info.gameEndTimestamp, body.info.gameCreation + CAST(body.info.gameDuration AS BIGINT) * 1000) AS end_ms
    FROM match_docs
    WHERE http_status = 200 AND body IS NOT NULL AND body.info IS NOT NULL
      AND body.info.gameCreation IS NOT NULL AND body.info.gameDuration IS NOT NULL
)
SELECT fetch_id, match_ref, epoch_ms(end_ms) AS game_end, fetched_at,
       (epoch_us(fetched_at) - end_ms * 1000) / 3600000000.0 AS lateness_hours
FROM fetches
WHERE (epoch_us(fetched_at) - end_ms * 1000) / 3600000000.0 > 48
