-- The stored leaderboard, every row and column.
SELECT * FROM players ORDER BY leaderboardRank ASC NULLS FIRST
