-- Win rate of each team side per platform and patch.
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
    SELECT match_ref, p.teamId AS teamId, any_value(info.platformId) AS platform,
           any_value(CASE WHEN info.gameVersion IS NULL THEN NULL ELSE array_to_string(string_split(info.gameVersion, '.')[1:2], '.') END) AS patch,
           arg_min(p.win, pos) AS result
    FROM parts
    WHERE p.teamId IS NOT NULL AND p.win IS NOT NULL
    GROUP BY match_ref, p.teamId
)
SELECT platform, patch, teamId, CAST(count(*) AS BIGINT) AS games, CAST(count(*) FILTER (WHERE result) AS BIGINT) AS wins,
       count(*) FILTER (WHERE result) / count(*) AS win_rate
FROM teams
GROUP BY ALL
