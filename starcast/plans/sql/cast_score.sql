-- Raw score text to an integer: integer part of a plain signed number, else null.
SELECT review_id, product_id, user_id, profile_name, helpfulness_numerator, helpfulness_denominator,
       CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS score,
       time, summary, text, variant, loaded_at
FROM review_feed
