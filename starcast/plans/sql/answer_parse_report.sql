-- Second-model outcomes per mode and model: failed, unparsed or the parsed rating.
WITH a AS (SELECT *, CASE WHEN mode = 'classifier' THEN (CASE WHEN regexp_extract(raw_output, '[0-9]', 0) <> '' THEN CAST(regexp_extract(raw_output, '[0-9]', 0) AS INTEGER) END)
            ELSE (CASE WHEN regexp_extract(raw_output, '(^|[^A-Za-z0-9_])([1-5])($|[^A-Za-z0-9_])', 2) <> '' THEN CAST(regexp_extract(raw_output, '(^|[^A-Za-z0-9_])([1-5])($|[^A-Za-z0-9_])', 2) AS INTEGER) END) END AS rating FROM model_answers),
o AS (SELECT mode, model_name, CASE WHEN error IS NOT NULL THEN 'failed' WHEN rating IS NULL THEN 'unparsed'
                                  ELSE CAST(rating AS VARCHAR) END AS outcome, latency_ms FROM a)
SELECT mode, model_name, outcome, count(*) AS calls, avg(latency_ms) AS mean_latency_ms FROM o
GROUP BY mode, model_name, outcome
