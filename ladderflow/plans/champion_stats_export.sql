-- Champion statistics with winRate rounded half up to a two-decimal percent label.
WITH grouped AS (
    SELECT min(championName) AS championName,
           count(championName) AS playCount,
           count(*) FILTER (WHERE win) AS winCount
    FROM participant_stats
    GROUP BY lower(strip_accents(championName))
), rated AS (
    SELECT championName,
           CAST(playCount AS BIGINT) AS playCount,
           CAST(winCount AS BIGINT) AS winCount,
           CAST(CAST((winCount * 2000000 + playCount) // NULLIF(2 * playCount, 0) AS DECIMAL(18, 0)) * 0.0001 AS DECIMAL(7, 4)) AS winRate
    FROM grouped
)
SELECT championName, playCount, winCount, winRate,
       CAST(CAST(floor(winRate * 100 + 0.5) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) || '%' AS label
FROM rated
