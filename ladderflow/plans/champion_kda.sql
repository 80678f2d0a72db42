-- Average kills, deaths, assists and overall KDA per champion group, from the current match documents.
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
    SELECT p.championName AS championName, lower(strip_accents(p.championName)) AS k, p.kills AS kills, p.deaths AS deaths, p.assists AS assists
    FROM parts WHERE p.championName IS NOT NULL
)
SELECT min(championName) AS championName, CAST(count(*) AS BIGINT) AS games,
       avg(kills) AS avg_kills, avg(deaths) AS avg_deaths, avg(assists) AS avg_assists,
       CASE WHEN count(*) FILTER (WHERE kills IS NOT NULL AND deaths IS NOT NULL AND assists IS NOT NULL) > 0 THEN
           sum(kills + assists) FILTER (WHERE kills IS NOT NULL AND deaths IS NOT NULL AND assists IS NOT NULL)
           / greatest(sum(deaths) FILTER (WHERE kills IS NOT NULL AND deaths IS NOT NULL AND assists IS NOT NULL), 1)::DOUBLE
       END AS kda
FROM rows
GROUP BY k
