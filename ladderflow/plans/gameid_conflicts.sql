-- Game ids found in the current documents of two or more match refs.
WITH current_docs AS (
    SELECT match_ref, body.info.gameId AS gameId
    FROM (
        SELECT match_ref, body, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs WHERE http_status = 200 AND body IS NOT NULL
    )
    WHERE rn = 1
)
SELECT gameId, CAST(count(*) AS BIGINT) AS refs, list_sort(list(match_ref)) AS match_refs
FROM current_docs
WHERE gameId IS NOT NULL
GROUP BY gameId
HAVING count(*) >= 2
