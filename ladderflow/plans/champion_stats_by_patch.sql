-- Plays, wins and win rate per patch and champion group, from the current match documents.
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
    SELECT CASE WHEN info.gameVersion IS NULL THEN NULL ELSE array_to_string(string_split(info.gameVersion, '.')[1:2], '.') END AS patch, p.championName AS championName, p.win AS win, lower(strip_accents(p.championName)) AS k
    FROM parts
), labels AS (
    SELECT k, min(championName) AS label FROM rows GROUP BY k
), grouped AS (
    SELECT patch, k, count(championName) AS playCount, count(*) FILTER (WHERE win) AS winCount
    FROM rows GROUP BY patch, k
)
SELECT patch, l.label AS championName,
    CAST(playCount AS BIGINT) AS playCount, CAST(winCount AS BIGINT) AS winCount,
    CAST(CAST((winCount * 2000000 + playCount) // NULLIF(2 * playCount, 0) AS DECIMAL(18, 0)) * 0.0001 AS DECIMAL(7, 4)) AS winRate
FROM grouped g LEFT JOIN labels l ON l.k IS NOT DISTINCT FROM g.k
