-- Outer U+0020 spaces removed from the text of every distinct delivery.
SELECT review_id, loaded_at, trim(text, ' ') AS text FROM (SELECT DISTINCT * FROM review_feed)
