-- Share of games in which each champion is banned, case and accents aside.
WITH drafts AS (
    SELECT match_ref, body.teams AS teams FROM (
        SELECT *, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM draft_docs WHERE http_status = 200 AND body IS NOT NULL
    ) WHERE rn = 1 AND len(body.teams) > 0
), teams AS (
    SELECT match_ref, unnest(teams) AS team FROM drafts
), bans AS (
    SELECT match_ref, unnest(team.bans).championName AS championName FROM teams
)
SELECT min(championName) AS championName, (SELECT count(*) FROM drafts) AS games,
       count(DISTINCT match_ref) AS banned, count(DISTINCT match_ref) / (SELECT count(*) FROM drafts) AS ban_rate
FROM bans WHERE championName IS NOT NULL GROUP BY lower(strip_accents(championName))
