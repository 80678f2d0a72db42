-- Status-200 document fetches that yield no participant rows, with the first reason that applies.
SELECT DISTINCT fetch_id, match_ref, fetched_at,
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN body.info IS NULL THEN 'no_info'
            WHEN body.info.participants IS NULL THEN 'no_participants'
            ELSE 'empty_participants' END AS reason
FROM match_docs
WHERE http_status = 200
  AND (body IS NULL OR body.info IS NULL OR body.info.participants IS NULL OR len(body.info.participants) = 0)
