-- Player pairs on the same team in at least five current documents, with games and wins together.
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
    SELECT match_ref, p.teamId AS teamId, p.puuid AS puuid, p.win AS win FROM parts
    WHERE p.puuid IS NOT NULL AND p.teamId IS NOT NULL
), pairs AS (
    SELECT a.match_ref, a.puuid AS puuid_a, b.puuid AS puuid_b,
           bool_and(coalesce(a.win, false) AND coalesce(b.win, false)) AS won
    FROM rows a JOIN rows b ON a.match_ref = b.match_ref AND a.teamId = b.teamId AND a.puuid < b.puuid
    GROUP BY ALL
)
SELECT puuid_a, puuid_b, CAST(count(*) AS BIGINT) AS games, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins
FROM pairs
GROUP BY ALL
HAVING count(*) >= 5
