-- Participant values that differ between the first and the latest usable fetch of a match.
WITH usable AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, match_ref, fetched_at, body.info.participants AS parts
    FROM match_docs
    WHERE http_status = 200 AND body IS NOT NULL AND body.info IS NOT NULL AND body.info.participants IS NOT NULL
), ends AS (
    SELECT match_ref, arg_min(fetch_id, (fetched_at, fetch_id)) AS first_id, arg_max(fetch_id, (fetched_at, fetch_id)) AS last_id
    FROM usable GROUP BY match_ref HAVING count(*) >= 2
), elems AS (
    SELECT fetch_id, unnest(generate_series(0, len(parts) - 1)) AS pos, unnest(parts) AS p FROM usable WHERE len(parts) > 0
), firsts AS (
    SELECT fetch_id, p.puuid AS puuid, arg_min(p, pos) AS p FROM elems WHERE p.puuid IS NOT NULL GROUP BY ALL
)
SELECT e.match_ref, a.puuid, a.p.summonerName AS first_name, b.p.summonerName AS last_name,
       a.p.kills AS first_kills, b.p.kills AS last_kills, a.p.deaths AS first_deaths, b.p.deaths AS last_deaths,
       a.p.assists AS first_assists, b.p.assists AS last_assists
FROM ends e
JOIN firsts a ON a.fetch_id = e.first_id
JOIN firsts b ON b.fetch_id = e.last_id AND b.puuid = a.puuid
WHERE a.p.summonerName IS DISTINCT FROM b.p.summonerName OR a.p.kills IS DISTINCT FROM b.p.kills
   OR a.p.deaths IS DISTINCT FROM b.p.deaths OR a.p.assists IS DISTINCT FROM b.p.assists
