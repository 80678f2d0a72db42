-- The fact table without players whose account was last answered with 404.
WITH erased AS (
    SELECT DISTINCT body.puuid AS puuid FROM summoner_docs
    WHERE http_status = 200 AND body.puuid IS NOT NULL AND summoner_id IN (
        SELECT summoner_id FROM summoner_docs WHERE http_status IN (200, 404)
        GROUP BY summoner_id
        HAVING last(http_status ORDER BY fetched_at, fetch_id) = 404
    )
)
SELECT * FROM participant_stats WHERE puuid NOT IN (SELECT puuid FROM erased)
