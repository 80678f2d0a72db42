-- The latest successful account document per summoner id.
SELECT summoner_id, body.puuid AS puuid, body.summonerLevel AS summonerLevel,
       body.profileIconId AS profileIconId, epoch_ms(body.revisionDate) AS revision, fetched_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY summoner_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM summoner_docs
    WHERE http_status = 200 AND body IS NOT NULL
)
WHERE rn = 1
