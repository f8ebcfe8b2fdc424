-- Rows equal in every column collapse to one.
SELECT DISTINCT * FROM review_feed
