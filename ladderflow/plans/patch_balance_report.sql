-- Pick, ban and win rates of every champion by patch, next to those of the patch before.
WITH docs AS (
    SELECT match_ref, body.info AS info FROM (
        SELECT *, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs WHERE http_status = 200 AND body IS NOT NULL
    ) WHERE rn = 1
), drafts AS (
    SELECT match_ref, body.teams AS teams FROM (
        SELECT *, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM draft_docs WHERE http_status = 200 AND body IS NOT NULL
    ) WHERE rn = 1
), games AS (
    SELECT match_ref, regexp_extract(info.gameVersion, '^[0-9]+\.[0-9]+') AS patch, info.participants AS participants, teams
    FROM docs JOIN drafts USING (match_ref)
    WHERE len(info.participants) > 0 AND len(teams) > 0 AND regexp_matches(info.gameVersion, '^[0-9]+\.[0-9]+')
), picks AS (
    SELECT match_ref, patch, p.championId AS championId, p.championName AS championName, p.win AS win
    FROM (SELECT match_ref, patch, unnest(participants) AS p FROM games) WHERE p.championId <> -1
), bans AS (
    SELECT match_ref, patch, b.championId AS championId, b.championName AS championName
    FROM (SELECT match_ref, patch, unnest(t.bans) AS b FROM (SELECT match_ref, patch, unnest(teams) AS t FROM games)) WHERE b.championId <> -1
), champions AS (
    SELECT championId, min(championName) AS championName
    FROM (SELECT championId, championName FROM picks UNION ALL SELECT championId, championName FROM bans) GROUP BY championId
), patches AS (
    SELECT patch, count(*) AS games FROM games GROUP BY patch
), rates AS (
    SELECT patch, championId, championName, games,
           coalesce(picked, 0) / games AS pick_rate, coalesce(banned, 0) / games AS ban_rate, won / played AS win_rate
    FROM patches CROSS JOIN champions
    LEFT JOIN (SELECT patch, championId, count(DISTINCT match_ref) AS picked, count(*) AS played, count(*) FILTER (WHERE win) AS won
               FROM picks GROUP BY patch, championId) USING (patch, championId)
    LEFT JOIN (SELECT patch, championId, count(DISTINCT match_ref) AS banned FROM bans GROUP BY patch, championId) USING (patch, championId)
)
SELECT *, lag(pick_rate) OVER w AS prev_pick_rate, lag(ban_rate) OVER w AS prev_ban_rate, lag(win_rate) OVER w AS prev_win_rate
FROM rates WINDOW w AS (PARTITION BY championId ORDER BY CAST(split_part(patch, '.', 1) AS INT), CAST(split_part(patch, '.', 2) AS INT))
