-- Per-player totals and KDA from the stored fact table.
SELECT puuid,
       CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE win) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE NOT win) AS BIGINT) AS losses,
       CAST(coalesce(sum(kills), 0) AS BIGINT) AS kills,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(assists), 0) AS BIGINT) AS assists,
       (coalesce(sum(kills), 0) + coalesce(sum(assists), 0)) / greatest(coalesce(sum(deaths), 0), 1)::DOUBLE AS kda
FROM participant_stats
GROUP BY puuid
