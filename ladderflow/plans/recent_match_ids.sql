-- The first 10 refs of each player's latest successful history.
WITH latest AS (
    SELECT puuid, body
    FROM (
        SELECT puuid, body,
               row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_histories
        WHERE http_status = 200 AND body IS NOT NULL
    )
    WHERE rn = 1
), kept AS (
    SELECT puuid, body[1:10] AS ids FROM latest WHERE len(body) > 0
)
SELECT puuid,
       CAST(unnest(generate_series(0, len(ids) - 1)) AS INTEGER) AS pos,
       unnest(ids) AS match_ref
FROM kept
