-- Declared columns of the stored tables, and how many rows break their length or key.
WITH declared(table_name, pos, column_name, type, max_length, is_key) AS (
    VALUES ('participant_stats', 0, 'matchId', 'bigint', NULL, true), ('participant_stats', 1, 'puuid', 'string', 100, true),
           ('participant_stats', 2, 'summonerName', 'string', 100, false), ('participant_stats', 3, 'championName', 'string', 50, false),
           ('participant_stats', 4, 'win', 'boolean', NULL, false), ('participant_stats', 5, 'kills', 'int', NULL, false),
           ('participant_stats', 6, 'deaths', 'int', NULL, false), ('participant_stats', 7, 'assists', 'int', NULL, false),
           ('participant_stats', 8, 'lp', 'int', NULL, false), ('participant_stats', 9, 'ladderRank', 'int', NULL, false),
           ('players', 0, 'puuid', 'string', 100, true), ('players', 1, 'leaderboardRank', 'int', NULL, false),
           ('players', 2, 'leaguePoints', 'int', NULL, false), ('players', 3, 'rank', 'string', 10, false),
           ('players', 4, 'wins', 'int', NULL, false), ('players', 5, 'losses', 'int', NULL, false),
           ('players', 6, 'veteran', 'boolean', NULL, false), ('players', 7, 'inactive', 'boolean', NULL, false),
           ('players', 8, 'freshBlood', 'boolean', NULL, false), ('players', 9, 'hotStreak', 'boolean', NULL, false),
           ('players', 10, 'last_updated', 'timestamp', NULL, false)
), bad(table_name, column_name, n) AS (
    SELECT 'participant_stats', 'matchId', count(*) FILTER (matchId IS NULL) FROM participant_stats
    UNION ALL SELECT 'participant_stats', 'puuid', count(*) FILTER (puuid IS NULL OR length(puuid) > 100) FROM participant_stats
    UNION ALL SELECT 'participant_stats', 'summonerName', count(*) FILTER (length(summonerName) > 100) FROM participant_stats
    UNION ALL SELECT 'participant_stats', 'championName', count(*) FILTER (length(championName) > 50) FROM participant_stats
    UNION ALL SELECT 'players', 'puuid', count(*) FILTER (puuid IS NULL OR length(puuid) > 100) FROM players
    UNION ALL SELECT 'players', 'rank', count(*) FILTER (length(rank) > 10) FROM players
), sizes(table_name, n) AS (
    SELECT 'participant_stats', count(*) FROM participant_stats UNION ALL SELECT 'players', count(*) FROM players
)
SELECT d.table_name, d.pos, d.column_name, d.type, d.max_length, d.is_key, s.n AS rows, coalesce(b.n, 0) AS bad_rows
FROM declared d JOIN sizes s USING (table_name) LEFT JOIN bad b ON b.table_name = d.table_name AND b.column_name = d.column_name
