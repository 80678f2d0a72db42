-- Each champion group against each opposing champion group in the same position.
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
    SELECT match_ref, p.teamId AS teamId, p.teamPosition AS position, p.championName AS championName,
           lower(strip_accents(p.championName)) AS k, p.win AS win
    FROM parts
    WHERE p.championName IS NOT NULL AND p.teamId IS NOT NULL AND p.teamPosition IS NOT NULL AND p.teamPosition <> ''
), labels AS (
    SELECT k, min(championName) AS label FROM rows GROUP BY k
)
SELECT a.position, la.label AS championName, lb.label AS opponent, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE a.win) AS BIGINT) AS wins, count(*) FILTER (WHERE a.win) / count(*) AS win_rate
FROM rows a JOIN rows b ON a.match_ref = b.match_ref AND a.teamId <> b.teamId AND a.position = b.position
JOIN labels la ON la.k = a.k JOIN labels lb ON lb.k = b.k
GROUP BY ALL
