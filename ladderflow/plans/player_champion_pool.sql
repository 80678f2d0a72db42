-- Per player: champion groups played and the most played one (ties to the smaller label) with its share.
WITH rows AS (
    SELECT puuid, championName, lower(strip_accents(championName)) AS k FROM participant_stats WHERE championName IS NOT NULL
), labels AS (
    SELECT k, min(championName) AS label FROM rows GROUP BY k
), counts AS (
    SELECT r.puuid, l.label, count(*) AS n FROM rows r JOIN labels l ON l.k = r.k GROUP BY ALL
), ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY puuid) AS games, count(*) OVER (PARTITION BY puuid) AS champions,
           row_number() OVER (PARTITION BY puuid ORDER BY n DESC, label) AS rn
    FROM counts
)
SELECT puuid, CAST(games AS BIGINT) AS games, CAST(champions AS BIGINT) AS champions, label AS top_champion,
       CAST(n AS BIGINT) AS top_games, n / games AS top_share
FROM ranked WHERE rn = 1
