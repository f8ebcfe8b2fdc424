-- Summary and text under their names, for every distinct delivery.
WITH d AS (SELECT DISTINCT * FROM review_feed)
SELECT review_id, loaded_at,
       'summary:' || chr(10) || coalesce(summary, '') || chr(10) || chr(10)
       || 'text:' || chr(10) || coalesce(text, '') || chr(10) || chr(10) AS combined
FROM d
