WITH clean AS (
  SELECT obs_id, lower(trim(series)) AS series, v1, v2, w, recorded_at, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at, v1, v2, w) AS rn
        FROM observations
        WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND w IS NOT NULL
          AND isfinite(v1) AND isfinite(v2) AND isfinite(w))
  WHERE rn = 1),
g AS (SELECT CAST(obs_id % 10 AS INTEGER) AS block, 2 * (3.0 * v1 + v2 - w) * v1 AS g0, 2 * (3.0 * v1 + v2 - w) * v2 AS g1 FROM clean)
SELECT block, 0 AS feature_index, sum(g0) AS grad_sum, count(*) AS n_rows FROM g GROUP BY block
UNION ALL SELECT block, 1, sum(g1), count(*) FROM g GROUP BY block
