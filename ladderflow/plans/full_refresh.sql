-- The fact table after refreshing the nx1 solo leaderboard into players and loading the matches of its top 20.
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
), latest_snapshot AS (
    SELECT fetch_id FROM (
        SELECT fetch_id, row_number() OVER (ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM (SELECT DISTINCT fetch_id, fetched_at FROM ladder_pages
              WHERE http_status = 200 AND body IS NOT NULL AND platform = 'nx1' AND queue = 'ranked_solo')
    ) WHERE rn = 1
), new_board AS (
    SELECT b.* FROM board b JOIN latest_snapshot l ON l.fetch_id = b.fetch_id
), accepted AS (
    SELECT count(*) > 0 AND count(*) = count(DISTINCT puuid) AND count(puuid) = count(*)
           AND coalesce(max(length(puuid)), 0) <= 100 AND coalesce(max(length(rank)), 0) <= 10 AS yes
    FROM new_board
), refreshed_players AS (
    SELECT puuid, leaderboardRank FROM new_board WHERE (SELECT yes FROM accepted)
    UNION ALL
    SELECT puuid, leaderboardRank FROM players WHERE NOT (SELECT yes FROM accepted)
), seeds AS (
    SELECT puuid FROM refreshed_players ORDER BY leaderboardRank ASC NULLS FIRST, puuid LIMIT 20
), latest AS (
    SELECT puuid, body FROM (
        SELECT h.puuid, h.body, row_number() OVER (PARTITION BY h.puuid ORDER BY h.fetched_at DESC, h.fetch_id DESC) AS rn
        FROM match_histories h JOIN seeds s ON s.puuid = h.puuid
        WHERE h.http_status = 200 AND h.body IS NOT NULL
    ) WHERE rn = 1
), refs AS (
    SELECT DISTINCT unnest(body[1:10]) AS match_ref FROM latest
), docs AS (
    SELECT match_ref, body FROM (
        SELECT d.match_ref, d.body, row_number() OVER (PARTITION BY d.match_ref ORDER BY d.fetched_at DESC, d.fetch_id DESC) AS rn
        FROM match_docs d JOIN refs r ON r.match_ref = d.match_ref
        WHERE d.http_status = 200 AND d.body IS NOT NULL
    ) WHERE rn = 1
), batch AS (
    SELECT match_ref, body.info.gameId AS matchId,
           unnest(generate_series(0, len(body.info.participants) - 1)) AS pos, unnest(body.info.participants) AS p
    FROM docs WHERE len(body.info.participants) > 0
), rejected AS (
    SELECT count(*) > 0 AS yes FROM batch
    WHERE matchId IS NULL OR p.puuid IS NULL OR length(p.puuid) > 100 OR length(p.summonerName) > 100 OR length(p.championName) > 50
), unioned AS (
    SELECT matchId, puuid, summonerName, championName, win, kills, deaths, assists, lp, ladderRank,
           0 AS src, NULL::VARCHAR AS o1, NULL::BIGINT AS o2, NULL::BIGINT AS o3
    FROM participant_stats
    UNION ALL
    SELECT matchId, p.puuid, p.summonerName, p.championName, p.win, p.kills, p.deaths, p.assists, NULL, NULL,
           1, match_ref, pos, NULL
    FROM batch
), merged AS (
    SELECT matchId, puuid,
           first(summonerName ORDER BY src, o1, o2, o3) AS summonerName,
           first(championName ORDER BY src, o1, o2, o3) AS championName,
           first(win ORDER BY src, o1, o2, o3) AS win,
           last(kills ORDER BY src, o1, o2, o3) AS kills,
           last(deaths ORDER BY src, o1, o2, o3) AS deaths,
           last(assists ORDER BY src, o1, o2, o3) AS assists,
           first(lp ORDER BY src, o1, o2, o3) AS lp,
           first(ladderRank ORDER BY src, o1, o2, o3) AS ladderRank
    FROM unioned
    GROUP BY matchId, puuid
)
SELECT * FROM merged WHERE NOT (SELECT yes FROM rejected)
UNION ALL
SELECT * FROM participant_stats WHERE (SELECT yes FROM rejected)
