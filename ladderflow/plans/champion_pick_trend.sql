-- Daily pick share per champion group and its mean over the seven days ending that day (fewer in the first week).
WITH current_docs AS (
    SELECT body FROM (
        SELECT body, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs WHERE http_status = 200 AND body IS NOT NULL
    ) WHERE rn = 1
), rows AS (
    SELECT CAST(epoch_ms(body.info.gameCreation) AS DATE) AS day, unnest(body.info.participants).championName AS championName
    FROM current_docs WHERE body.info.gameCreation IS NOT NULL
), named AS (
    SELECT day, championName, lower(strip_accents(championName)) AS k FROM rows WHERE championName IS NOT NULL
), labels AS (
    SELECT k, min(championName) AS label FROM named GROUP BY k
), daily AS (
    SELECT day, l.label AS championName, count(*) AS picks FROM named n JOIN labels l ON l.k = n.k GROUP BY ALL
), shares AS (
    SELECT day, championName, picks, picks / sum(picks) OVER (PARTITION BY day) AS share FROM daily
)
SELECT day, championName, CAST(picks AS BIGINT) AS picks, share,
       sum(share) OVER (PARTITION BY championName ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
           / least(7, day - min(day) OVER () + 1) AS share_avg
FROM shares
