-- Null count and ratio of every feed column.
SELECT 'review_id' AS column_name, CAST(count(*) - count(review_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CASE WHEN count(*) > 0 THEN (count(*) - count(review_id)) / count(*) END AS null_ratio FROM review_feed
UNION ALL
SELECT 'product_id' AS column_name, CAST(count(*) - count(product_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CASE WHEN count(*) > 0 THEN (count(*) - count(product_id)) / count(*) END AS null_ratio FROM review_feed
UNION ALL
SELECT 'user_id' AS column_name, CAST(count(*) - count(user_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CASE WHEN count(*) > 0 THEN (count(*) - count(user_id)) / count(*) END AS null_ratio FROM review_feed
UNION ALL
SELECT 'profile_name' AS column_name, CAST(count(*) - count(profile_name) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CASE WHEN count(*) > 0 THEN (count(*) - count(profile_name)) / count(*) END AS null_ratio FROM review_feed
UNION ALL
SELECT 'helpfulness_numerator' AS column_name, CAST(count(*) - count(helpfulness_numerator) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CASE WHEN count(*) > 0 THEN (count(*) - count(helpfulness_numerator)) / count(*) END AS null_ratio FROM review_feed
UNION ALL
SELECT 'helpfulness_denominator' AS column_name, CAST(count(*) - count(helpfulness_denominator) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CASE WHEN count(*) > 0 THEN (count(*) - count(helpfulness_denominator)) / count(*) END AS null_ratio FROM review_feed
UNION ALL
SELECT 'score' AS column_name, CAST(count(*) - count(score) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CASE WHEN count(*) > 0 THEN (count(*) - count(score)) / count(*) END AS null_ratio FROM review_feed
UNION ALL
SELECT 'time' AS column_name, CAST(count(*) - count(time) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CASE WHEN count(*) > 0 THEN (count(*) - count(time)) / count(*) END AS null_ratio FROM review_feed
UNION ALL
SELECT 'summary' AS column_name, CAST(count(*) - count(summary) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CASE WHEN count(*) > 0 THEN (count(*) - count(summary)) / count(*) END AS null_ratio FROM review_feed
UNION ALL
SELECT 'text' AS column_name, CAST(count(*) - count(text) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CASE WHEN count(*) > 0 THEN (count(*) - count(text)) / count(*) END AS null_ratio FROM review_feed
UNION ALL
SELECT 'variant' AS column_name, CAST(count(*) - count(variant) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CASE WHEN count(*) > 0 THEN (count(*) - count(variant)) / count(*) END AS null_ratio FROM review_feed
UNION ALL
SELECT 'loaded_at' AS column_name, CAST(count(*) - count(loaded_at) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CASE WHEN count(*) > 0 THEN (count(*) - count(loaded_at)) / count(*) END AS null_ratio FROM review_feed
