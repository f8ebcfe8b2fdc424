-- First ASCII digit of each classifier answer.
SELECT answer_id, review_id, CASE WHEN regexp_extract(raw_output, '[0-9]', 0) <> '' THEN CAST(regexp_extract(raw_output, '[0-9]', 0) AS INTEGER) END AS rating
FROM model_answers WHERE mode = 'classifier'
