WITH clean AS (
  SELECT obs_id, lower(trim(series)) AS series, v1, v2, w, recorded_at, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at, v1, v2, w) AS rn
        FROM observations
        WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND w IS NOT NULL
          AND isfinite(v1) AND isfinite(v2) AND isfinite(w))
  WHERE rn = 1)
SELECT series, count(*) AS n, sum(v1) AS s_v1, sum(v2) AS s_v2, sum(w) AS s_w, sum(v1 * v1) AS s_v1v1,
       sum(v1 * v2) AS s_v1v2, sum(v2 * v2) AS s_v2v2, sum(v1 * w) AS s_v1w, sum(v2 * w) AS s_v2w, sum(w * w) AS s_ww
FROM clean WHERE series IS NOT NULL GROUP BY series
