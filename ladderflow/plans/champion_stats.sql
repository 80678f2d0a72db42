-- Plays, wins and win rate per case/accent-insensitive champion group over all stored rows.
WITH grouped AS (
    SELECT min(championName) AS championName,
           count(championName) AS playCount,
           count(*) FILTER (WHERE win) AS winCount
    FROM participant_stats
    GROUP BY lower(strip_accents(championName))
)
SELECT championName,
       CAST(playCount AS BIGINT) AS playCount,
       CAST(winCount AS BIGINT) AS winCount,
       CAST(CAST((winCount * 2000000 + playCount) // NULLIF(2 * playCount, 0) AS DECIMAL(18, 0)) * 0.0001 AS DECIMAL(7, 4)) AS winRate
FROM grouped
ORDER BY playCount DESC
