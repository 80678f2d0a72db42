-- Longest win and loss streaks and the current streak per player, in matchId order.
WITH ordered AS (
    SELECT puuid, matchId, win,
           CASE WHEN win IS NOT NULL AND lag(win) OVER w IS NOT DISTINCT FROM win THEN 0 ELSE 1 END AS starts
    FROM participant_stats
    WINDOW w AS (PARTITION BY puuid ORDER BY matchId)
), runs AS (
    SELECT puuid, matchId, win, sum(starts) OVER (PARTITION BY puuid ORDER BY matchId) AS run FROM ordered
), lengths AS (
    SELECT puuid, run, any_value(win) AS win, count(*) AS n, max(matchId) AS last_match FROM runs GROUP BY puuid, run
), last_run AS (
    SELECT puuid, win, n FROM (
        SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY last_match DESC) AS rn FROM lengths
    ) WHERE rn = 1
)
SELECT l.puuid, CAST(sum(l.n) AS BIGINT) AS games,
       CAST(coalesce(max(l.n) FILTER (WHERE l.win), 0) AS INTEGER) AS longest_win,
       CAST(coalesce(max(l.n) FILTER (WHERE NOT l.win), 0) AS INTEGER) AS longest_loss,
       CAST(any_value(CASE WHEN r.win THEN r.n WHEN NOT r.win THEN -r.n ELSE 0 END) AS INTEGER) AS current
FROM lengths l JOIN last_run r ON r.puuid = l.puuid
GROUP BY l.puuid
