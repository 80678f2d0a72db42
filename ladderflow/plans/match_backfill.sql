-- The fact table after replaying every successful document fetch in fetch order, leaving out bad rows.
WITH fetches AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, fetched_at, body FROM match_docs
    WHERE http_status = 200 AND body IS NOT NULL AND len(body.info.participants) > 0
), rows AS (
    SELECT fetch_id, fetched_at, body.info.gameId AS matchId,
           unnest(generate_series(0, len(body.info.participants) - 1)) AS pos, unnest(body.info.participants) AS p
    FROM fetches
), good AS (
    SELECT * FROM rows
    WHERE NOT (matchId IS NULL OR p.puuid IS NULL OR length(p.puuid) > 100 OR coalesce(length(p.summonerName) > 100, false)
               OR coalesce(length(p.championName) > 50, false))
), unioned AS (
    SELECT matchId, puuid, summonerName, championName, win, kills, deaths, assists, lp, ladderRank,
           0 AS src, NULL::TIMESTAMPTZ AS o1, NULL::BIGINT AS o2, NULL::BIGINT AS o3
    FROM participant_stats
    UNION ALL
    SELECT matchId, p.puuid, p.summonerName, p.championName, p.win, p.kills, p.deaths, p.assists, NULL, NULL,
           1, fetched_at, fetch_id, pos
    FROM good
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
SELECT * FROM merged
