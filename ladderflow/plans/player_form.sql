-- Each player's win rate over their last 20 stored games (by matchId) next to their overall rate.
WITH ranked AS (
    SELECT puuid, win, row_number() OVER (PARTITION BY puuid ORDER BY matchId DESC) AS r FROM participant_stats
)
SELECT puuid, CAST(count(*) AS BIGINT) AS games,
       count(*) FILTER (WHERE win) / count(*) AS win_rate,
       CAST(count(*) FILTER (WHERE r <= 20) AS BIGINT) AS recent_games,
       count(*) FILTER (WHERE r <= 20 AND win) / count(*) FILTER (WHERE r <= 20) AS recent_win_rate,
       count(*) FILTER (WHERE r <= 20 AND win) / count(*) FILTER (WHERE r <= 20) - count(*) FILTER (WHERE win) / count(*) AS form
FROM ranked
GROUP BY puuid
