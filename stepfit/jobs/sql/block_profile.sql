WITH clean AS (
  SELECT obs_id, lower(trim(series)) AS series, v1, v2, w, recorded_at, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at, v1, v2, w) AS rn
        FROM observations
        WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND w IS NOT NULL
          AND isfinite(v1) AND isfinite(v2) AND isfinite(w))
  WHERE rn = 1),
b AS (SELECT CAST(obs_id % 10 AS INTEGER) AS block FROM clean),
per AS (SELECT block, count(*) AS n_rows FROM b GROUP BY block)
SELECT block, n_rows, (SELECT count(*) FROM per)::INTEGER AS n_blocks FROM per
UNION ALL SELECT NULL, (SELECT count(*) FROM b), (SELECT count(*) FROM per)::INTEGER
