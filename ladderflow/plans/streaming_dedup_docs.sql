-- One row per distinct match-document fetch.
SELECT DISTINCT ON (fetch_id) fetch_id, match_ref, fetched_at, http_status, body IS NOT NULL AS has_body
FROM match_docs
