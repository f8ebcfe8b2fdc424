-- The feed narrowed to the columns the classifier uses.
SELECT review_id, score, text FROM review_feed
