-- Hourly picks and wins per champion group by game end, from each match's earliest fetch landing within 48 hours after the hour.
WITH fetches AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, match_ref, fetched_at,
           date_trunc('hour', epoch_ms(body.info.gameCreation + CAST(body.info.gameDuration AS BIGINT) * 1000)) AS window_start,
           body.info.participants AS parts
    FROM match_docs
    WHERE http_status = 200 AND body IS NOT NULL AND body.info IS NOT NULL AND body.info.participants IS NOT NULL
      AND body.info.gameCreation IS NOT NULL AND body.info.gameDuration IS NOT NULL
), counting AS (
    SELECT * FROM fetches WHERE timezone('UTC', fetched_at) <= window_start + INTERVAL 49 HOUR
), chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at, fetch_id) AS rn FROM counting
    ) WHERE rn = 1
), picks AS (
    SELECT window_start, unnest(parts) AS p FROM chosen
), rows AS (
    SELECT window_start, p.championName AS championName, lower(strip_accents(p.championName)) AS k, p.win AS win
    FROM picks WHERE p.championName IS NOT NULL
), labels AS (
    SELECT k, min(championName) AS label FROM rows GROUP BY k
)
SELECT window_start, l.label AS championName, CAST(count(*) AS BIGINT) AS picks, CAST(count(*) FILTER (WHERE win) AS BIGINT) AS wins
FROM rows r JOIN labels l ON l.k = r.k
GROUP BY ALL
