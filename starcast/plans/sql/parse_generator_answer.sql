-- First digit 1-5 of each generator answer not touching a letter, digit or underscore.
SELECT answer_id, review_id, CASE WHEN regexp_extract(raw_output, '(^|[^A-Za-z0-9_])([1-5])($|[^A-Za-z0-9_])', 2) <> '' THEN CAST(regexp_extract(raw_output, '(^|[^A-Za-z0-9_])([1-5])($|[^A-Za-z0-9_])', 2) AS INTEGER) END AS rating
FROM model_answers WHERE mode = 'generator'
