-- Result, picks and bans of every match whose document and draft are both known.
WITH docs AS (
    SELECT match_ref, fetched_at, body.info AS info FROM (
        SELECT *, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs WHERE http_status = 200 AND body IS NOT NULL
    ) WHERE rn = 1
), drafts AS (
    SELECT match_ref, fetched_at, body.teams AS teams FROM (
        SELECT *, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM draft_docs WHERE http_status = 200 AND body IS NOT NULL
    ) WHERE rn = 1
)
SELECT match_ref, make_timestamp(info.gameCreation * 1000) AS started,
       list_filter(info.participants, lambda p: p.win AND p.teamId IS NOT NULL)[1].teamId AS winner,
       coalesce(list_transform(info.participants, lambda p: row(p.teamId, p.championName)), []) AS picks,
       coalesce(flatten(list_transform(teams, lambda t: coalesce(
           list_transform(list_filter(t.bans, lambda b: b.championName IS NOT NULL), lambda b: row(t.teamId, b.championName)), []))), []) AS bans,
       greatest(docs.fetched_at, drafts.fetched_at) AS updated_at
FROM docs JOIN drafts USING (match_ref)
