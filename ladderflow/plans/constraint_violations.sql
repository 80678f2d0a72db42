-- Participant rows of current documents that break a stored-table rule, one row per rule.
WITH current_docs AS (
    SELECT match_ref, fetch_id, fetched_at, body
    FROM (
        SELECT match_ref, fetch_id, fetched_at, body,
               row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs
        WHERE http_status = 200 AND body IS NOT NULL
    )
    WHERE rn = 1
), parts AS (
    SELECT match_ref, body.info AS info,
           unnest(generate_series(0, len(body.info.participants) - 1)) AS pos,
           unnest(body.info.participants) AS p
    FROM current_docs
    WHERE len(body.info.participants) > 0
), rows AS (
    SELECT match_ref, CAST(pos AS INTEGER) AS pos, info.gameId AS matchId, p.puuid AS puuid,
           p.summonerName AS summonerName, p.championName AS championName
    FROM parts
), dups AS (
    SELECT matchId, puuid FROM rows WHERE matchId IS NOT NULL AND puuid IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT match_ref, pos, matchId, puuid, 'null_key' AS rule FROM rows WHERE matchId IS NULL OR puuid IS NULL
UNION ALL SELECT match_ref, pos, matchId, puuid, 'puuid_length' FROM rows WHERE length(puuid) > 100
UNION ALL SELECT match_ref, pos, matchId, puuid, 'name_length' FROM rows WHERE length(summonerName) > 100
UNION ALL SELECT match_ref, pos, matchId, puuid, 'champion_length' FROM rows WHERE length(championName) > 50
UNION ALL SELECT r.match_ref, r.pos, r.matchId, r.puuid, 'duplicate_key' FROM rows r JOIN dups d ON d.matchId = r.matchId AND d.puuid = r.puuid
