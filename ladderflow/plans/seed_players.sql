-- The 20 best-ranked stored players (ranks ascending, nulls first).
SELECT puuid, leaderboardRank FROM players ORDER BY leaderboardRank ASC NULLS FIRST, puuid LIMIT 20
