-- Players with at least 20 stored games whose most played champion group makes up at least 60% of them.
WITH rows AS (
    SELECT puuid, championName, win, lower(strip_accents(championName)) AS k FROM participant_stats WHERE championName IS NOT NULL
), labels AS (
    SELECT k, min(championName) AS label FROM rows GROUP BY k
), counts AS (
    SELECT r.puuid, l.label, count(*) AS n, count(*) FILTER (WHERE r.win) AS w FROM rows r JOIN labels l ON l.k = r.k GROUP BY ALL
), ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY puuid) AS games, row_number() OVER (PARTITION BY puuid ORDER BY n DESC, label) AS rn
    FROM counts
)
SELECT puuid, CAST(games AS BIGINT) AS games, label AS top_champion, n / games AS top_share, CAST(w AS BIGINT) AS top_wins
FROM ranked WHERE rn = 1 AND games >= 20 AND n / games >= 0.6
