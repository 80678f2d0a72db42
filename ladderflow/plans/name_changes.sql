-- Players seen under more than one summonerName in the current documents.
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
    SELECT p.puuid AS puuid, p.summonerName AS name, info.gameCreation AS created
    FROM parts
    WHERE p.puuid IS NOT NULL AND p.summonerName IS NOT NULL AND p.summonerName <> '' AND info.gameCreation IS NOT NULL
), names AS (
    SELECT puuid, name, min(created) AS f, max(created) AS l, count(*) AS games FROM rows GROUP BY ALL
)
SELECT puuid, name, epoch_ms(f) AS first_game, epoch_ms(l) AS last_game, CAST(games AS BIGINT) AS games
FROM names
WHERE puuid IN (SELECT puuid FROM names GROUP BY puuid HAVING count(*) >= 2)
