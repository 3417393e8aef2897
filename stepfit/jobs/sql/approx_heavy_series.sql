WITH clean AS (
  SELECT obs_id, lower(trim(series)) AS series, v1, v2, w, recorded_at, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at, v1, v2, w) AS rn
        FROM observations
        WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND w IS NOT NULL
          AND isfinite(v1) AND isfinite(v2) AND isfinite(w))
  WHERE rn = 1),
c AS (SELECT series, count(*) AS approx_rows FROM clean WHERE series IS NOT NULL GROUP BY series)
SELECT series, approx_rows FROM c WHERE approx_rows >= 0.045 * (SELECT sum(approx_rows) FROM c)
