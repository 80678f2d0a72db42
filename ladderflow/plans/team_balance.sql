-- Per match and team: players, kill and gold totals, result and gold lead.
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
), teams AS (
    SELECT match_ref, p.teamId AS teamId, any_value(info.gameId) AS gameId, count(*) AS players,
           coalesce(sum(p.kills), 0) AS kills, coalesce(sum(p.goldEarned), 0) AS gold,
           CASE WHEN bool_or(p.win) THEN true WHEN count(p.win) > 0 THEN false END AS win
    FROM parts
    WHERE p.teamId IS NOT NULL
    GROUP BY match_ref, p.teamId
)
SELECT match_ref, teamId, gameId, CAST(players AS BIGINT) AS players, CAST(kills AS BIGINT) AS kills,
       CAST(gold AS BIGINT) AS gold, win,
       CAST(gold - (sum(gold) OVER (PARTITION BY match_ref) - gold) AS BIGINT) AS gold_diff
FROM teams
