-- The fact table after loading the recent matches of the 20 seed players (10 ids each) as one batch.
WITH seeds AS (
    SELECT puuid FROM players ORDER BY leaderboardRank ASC NULLS FIRST, puuid LIMIT 20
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
