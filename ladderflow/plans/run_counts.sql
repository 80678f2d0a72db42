-- The counts a match load over these tables reports.
WITH seeds AS (
    SELECT puuid FROM players ORDER BY leaderboardRank ASC NULLS FIRST, puuid LIMIT 20
), ok AS (
    SELECT h.puuid, h.fetch_id, h.fetched_at, h.body FROM match_histories h JOIN seeds s ON s.puuid = h.puuid
    WHERE h.http_status = 200 AND h.body IS NOT NULL
), latest AS (
    SELECT puuid, body FROM (
        SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM ok
    ) WHERE rn = 1
), refs AS (
    SELECT DISTINCT unnest(body[1:10]) AS match_ref FROM latest
), docs AS (
    SELECT match_ref, body FROM (
        SELECT d.match_ref, d.body, row_number() OVER (PARTITION BY d.match_ref ORDER BY d.fetched_at DESC, d.fetch_id DESC) AS rn
        FROM match_docs d JOIN refs r ON r.match_ref = d.match_ref
        WHERE d.http_status = 200 AND d.body IS NOT NULL
    ) WHERE rn = 1
), batch AS (
    SELECT body.info.gameId AS matchId, unnest(body.info.participants) AS p FROM docs WHERE len(body.info.participants) > 0
), keys AS (
    SELECT DISTINCT matchId, p.puuid AS puuid FROM batch
)
SELECT CAST((SELECT count(*) FROM seeds) AS BIGINT) AS seeds,
       CAST((SELECT count(DISTINCT puuid) FROM ok) AS BIGINT) AS histories,
       CAST((SELECT count(*) FROM refs) AS BIGINT) AS distinct_ids,
       CAST((SELECT count(*) FROM docs) AS BIGINT) AS documents,
       CAST((SELECT count(*) FROM batch) AS BIGINT) AS batch_rows,
       CAST((SELECT count(*) FROM keys k WHERE NOT EXISTS (SELECT 1 FROM participant_stats s WHERE s.matchId = k.matchId AND s.puuid = k.puuid)) AS BIGINT) AS inserted,
       CAST((SELECT count(*) FROM keys k WHERE EXISTS (SELECT 1 FROM participant_stats s WHERE s.matchId = k.matchId AND s.puuid = k.puuid)) AS BIGINT) AS updated,
       (SELECT count(*) > 0 FROM batch WHERE matchId IS NULL OR p.puuid IS NULL OR length(p.puuid) > 100
            OR length(p.summonerName) > 100 OR length(p.championName) > 50) AS rejected
