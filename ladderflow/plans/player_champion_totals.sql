-- Each player's totals per champion over the current match documents.
WITH docs AS (
    SELECT body.info AS info FROM (
        SELECT *, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs WHERE http_status = 200 AND body IS NOT NULL
    ) WHERE rn = 1
), rows AS (
    SELECT info.gameCreation AS created, unnest(info.participants) AS p FROM docs
)
SELECT p.puuid AS puuid, p.championId AS championId, count(*) AS games, count(*) FILTER (WHERE p.win) AS wins,
       CAST(coalesce(sum(p.kills), 0) AS BIGINT) AS kills, CAST(coalesce(sum(p.deaths), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(p.assists), 0) AS BIGINT) AS assists, make_timestamp(max(created) * 1000) AS last_game
FROM rows WHERE p.puuid IS NOT NULL AND p.championId IS NOT NULL GROUP BY p.puuid, p.championId
