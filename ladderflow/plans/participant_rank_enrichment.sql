-- Stored fact rows with lp and ladderRank taken from the stored leaderboard.
SELECT s.matchId, s.puuid, s.summonerName, s.championName, s.win, s.kills, s.deaths, s.assists,
       p.leaguePoints AS lp, p.leaderboardRank AS ladderRank
FROM participant_stats s LEFT JOIN players p ON p.puuid = s.puuid
