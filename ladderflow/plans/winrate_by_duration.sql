-- Champion win rates per five-minute game-length bucket, from the current match documents.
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
    SELECT CAST(floor(info.gameDuration / 300) * 5 AS INTEGER) AS bucket, p.championName AS championName,
           lower(strip_accents(p.championName)) AS k, p.win AS win
    FROM parts WHERE p.championName IS NOT NULL AND info.gameDuration IS NOT NULL
), labels AS (
    SELECT k, min(championName) AS label FROM rows GROUP BY k
)
SELECT bucket, l.label AS championName, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE win) AS BIGINT) AS wins, count(*) FILTER (WHERE win) / count(*) AS win_rate
FROM rows r JOIN labels l ON l.k = r.k
GROUP BY bucket, l.label
