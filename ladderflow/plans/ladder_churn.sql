-- Players entering, leaving and staying in each ladder's top 100 between consecutive non-empty snapshots.
WITH fetches AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, platform, queue, fetched_at,
           from_json(json_extract(body, '$.entries'), '["json"]') AS arr
    FROM ladder_pages
    WHERE http_status = 200 AND body IS NOT NULL
), raw AS (
    SELECT fetch_id, platform, queue, fetched_at,
           unnest(generate_series(0, len(arr) - 1)) AS pos, unnest(arr) AS e
    FROM fetches
    WHERE len(arr) > 0
), entries AS (
    SELECT fetch_id, platform, queue, fetched_at, CAST(pos AS INTEGER) AS pos,
           CASE WHEN json_type(e, '$.summonerId') = 'VARCHAR' THEN json_extract_string(e, '$.summonerId') END AS summonerId,
           CASE WHEN json_type(e, '$.puuid') = 'VARCHAR' THEN json_extract_string(e, '$.puuid') END AS puuid,
           coalesce(json_exists(e, '$.puuid'), false) AS has_puuid,
           CASE WHEN json_type(e, '$.leaguePoints') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.leaguePoints') AS INTEGER) END AS leaguePoints,
           coalesce(json_exists(e, '$.leaguePoints'), false) AS has_points,
           CASE WHEN json_type(e, '$.rank') = 'VARCHAR' THEN json_extract_string(e, '$.rank') END AS rank,
           coalesce(json_exists(e, '$.rank'), false) AS has_rank,
           CASE WHEN json_type(e, '$.wins') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.wins') AS INTEGER) END AS wins,
           coalesce(json_exists(e, '$.wins'), false) AS has_wins,
           CASE WHEN json_type(e, '$.losses') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.losses') AS INTEGER) END AS losses,
           coalesce(json_exists(e, '$.losses'), false) AS has_losses,
           CASE WHEN json_type(e, '$.veteran') = 'BOOLEAN' THEN CAST(json_extract(e, '$.veteran') AS BOOLEAN) END AS veteran,
           coalesce(json_exists(e, '$.veteran'), false) AS has_veteran,
           CASE WHEN json_type(e, '$.inactive') = 'BOOLEAN' THEN CAST(json_extract(e, '$.inactive') AS BOOLEAN) END AS inactive,
           coalesce(json_exists(e, '$.inactive'), false) AS has_inactive,
           CASE WHEN json_type(e, '$.freshBlood') = 'BOOLEAN' THEN CAST(json_extract(e, '$.freshBlood') AS BOOLEAN) END AS freshBlood,
           coalesce(json_exists(e, '$.freshBlood'), false) AS has_freshBlood,
           CASE WHEN json_type(e, '$.hotStreak') = 'BOOLEAN' THEN CAST(json_extract(e, '$.hotStreak') AS BOOLEAN) END AS hotStreak,
           coalesce(json_exists(e, '$.hotStreak'), false) AS has_hotStreak
    FROM raw
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY fetch_id
        ORDER BY (has_points AND leaguePoints IS NULL), CASE WHEN has_points THEN leaguePoints ELSE 0 END DESC, pos
    ) AS r
    FROM entries
), board AS (
    SELECT fetch_id, platform, queue, fetched_at, puuid, CAST(r AS INTEGER) AS leaderboardRank,
           CASE WHEN has_points THEN leaguePoints ELSE 0 END AS leaguePoints,
           CASE WHEN has_rank THEN rank ELSE 'N/A' END AS rank,
           CASE WHEN has_wins THEN wins ELSE 0 END AS wins,
           CASE WHEN has_losses THEN losses ELSE 0 END AS losses,
           CASE WHEN has_veteran THEN veteran ELSE false END AS veteran,
           CASE WHEN has_inactive THEN inactive ELSE false END AS inactive,
           CASE WHEN has_freshBlood THEN freshBlood ELSE false END AS freshBlood,
           CASE WHEN has_hotStreak THEN hotStreak ELSE false END AS hotStreak
    FROM ranked
    WHERE r <= 100 AND has_puuid
), sets AS (
    SELECT platform, queue, fetch_id, fetched_at, puuid
    FROM board WHERE puuid IS NOT NULL GROUP BY ALL
), snaps AS (
    SELECT platform, queue, fetch_id, fetched_at,
           row_number() OVER (PARTITION BY platform, queue ORDER BY fetched_at, fetch_id) AS seq
    FROM (SELECT DISTINCT platform, queue, fetch_id, fetched_at FROM sets)
), pairs AS (
    SELECT c.platform, c.queue, c.fetch_id, c.fetched_at, p.fetch_id AS prev_id
    FROM snaps c JOIN snaps p ON p.platform = c.platform AND p.queue = c.queue AND p.seq = c.seq - 1
)
SELECT platform, queue, fetch_id, fetched_at,
       CAST((SELECT count(*) FROM sets s WHERE s.fetch_id = pairs.fetch_id
             AND s.puuid NOT IN (SELECT puuid FROM sets q WHERE q.fetch_id = pairs.prev_id)) AS BIGINT) AS entered,
       CAST((SELECT count(*) FROM sets s WHERE s.fetch_id = pairs.prev_id
             AND s.puuid NOT IN (SELECT puuid FROM sets q WHERE q.fetch_id = pairs.fetch_id)) AS BIGINT) AS departed,
       CAST((SELECT count(*) FROM sets s WHERE s.fetch_id = pairs.fetch_id
             AND s.puuid IN (SELECT puuid FROM sets q WHERE q.fetch_id = pairs.prev_id)) AS BIGINT) AS stayed
FROM pairs
