-- Each player's games grouped into sessions separated by breaks of more than 30 minutes.
WITH current_docs AS (
    SELECT match_ref, body
    FROM (
        SELECT match_ref, body, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs WHERE http_status = 200 AND body IS NOT NULL
    )
    WHERE rn = 1
), games AS (
    SELECT match_ref, body.info.gameCreation AS s, body.info.gameCreation + CAST(body.info.gameDuration AS BIGINT) * 1000 AS e,
           unnest(body.info.participants) AS p
    FROM current_docs
    WHERE body.info.gameCreation IS NOT NULL AND body.info.gameDuration IS NOT NULL
), flagged AS (
    SELECT p.puuid AS puuid, s, e, p.win AS win,
           CASE WHEN max(e) OVER (PARTITION BY p.puuid ORDER BY s, match_ref, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                  OR s > max(e) OVER (PARTITION BY p.puuid ORDER BY s, match_ref, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1800000
                THEN 1 ELSE 0 END AS opens,
           match_ref
    FROM games
    WHERE p.puuid IS NOT NULL
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY puuid ORDER BY s, match_ref, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT puuid, epoch_ms(min(s)) AS session_start, epoch_ms(max(e)) AS session_end,
       CAST(count(*) AS BIGINT) AS games, CAST(count(*) FILTER (WHERE win) AS BIGINT) AS wins
FROM numbered
GROUP BY puuid, session
