-- Games and wins for each pair of champion groups on the same team.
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
    SELECT match_ref, pos, p.teamId AS teamId, p.championName AS championName, lower(strip_accents(p.championName)) AS k, p.win AS win
    FROM parts WHERE p.championName IS NOT NULL AND p.teamId IS NOT NULL
), labels AS (
    SELECT k, min(championName) AS label FROM rows GROUP BY k
), pairs AS (
    SELECT la.label AS x, lb.label AS y, coalesce(a.win, false) AND coalesce(b.win, false) AS won
    FROM rows a JOIN rows b ON a.match_ref = b.match_ref AND a.teamId = b.teamId AND a.pos < b.pos AND a.k <> b.k
    JOIN labels la ON la.k = a.k JOIN labels lb ON lb.k = b.k
)
SELECT least(x, y) AS champion_a, greatest(x, y) AS champion_b, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins, count(*) FILTER (WHERE won) / count(*) AS win_rate
FROM pairs
GROUP BY ALL
