-- The stored leaderboard with each player's latest stored name and stored game count.
WITH per_player AS (
    SELECT puuid, count(*) AS games, max(matchId) AS last_match
    FROM participant_stats
    GROUP BY puuid
)
SELECT p.puuid, p.leaderboardRank, p.leaguePoints,
       (SELECT s.summonerName FROM participant_stats s WHERE s.puuid = p.puuid AND s.matchId = pp.last_match) AS summonerName,
       CAST(coalesce(pp.games, 0) AS BIGINT) AS games
FROM players p LEFT JOIN per_player pp ON pp.puuid = p.puuid
