-- Every successful ladder fetch unnested into one row per entry, with key-presence flags.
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
)
SELECT fetch_id, platform, queue, fetched_at, pos, summonerId, puuid, has_puuid, leaguePoints, has_points,
       rank, wins, losses, veteran, inactive, freshBlood, hotStreak
FROM entries
