-- The current document of each match ref, one row per participant element.
WITH current_docs AS (
    SELECT match_ref, body
    FROM (
        SELECT match_ref, body,
               row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs
        WHERE http_status = 200 AND body IS NOT NULL
    )
    WHERE rn = 1
), parts AS (
    SELECT match_ref,
           body.info.gameId AS matchId,
           unnest(generate_series(0, len(body.info.participants) - 1)) AS pos,
           unnest(body.info.participants) AS p
    FROM current_docs
    WHERE body.info.participants IS NOT NULL AND len(body.info.participants) > 0
)
SELECT match_ref, CAST(pos AS INTEGER) AS pos, matchId,
       p.puuid AS puuid, p.summonerName AS summonerName, p.championName AS championName,
       p.win AS win, p.kills AS kills, p.deaths AS deaths, p.assists AS assists,
       0 AS lp, 0 AS ladderRank
FROM parts
