-- First 20 deliveries by review_id, then loaded_at.
SELECT review_id, loaded_at, score, text FROM review_feed ORDER BY review_id, loaded_at LIMIT 20
