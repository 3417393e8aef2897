WITH clean AS (
  SELECT obs_id, lower(trim(series)) AS series, v1, v2, w, recorded_at, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at, v1, v2, w) AS rn
        FROM observations
        WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND w IS NOT NULL
          AND isfinite(v1) AND isfinite(v2) AND isfinite(w))
  WHERE rn = 1),
s AS (SELECT series, count(*) AS n, sum(v1 * v1) AS a, sum(v1 * v2) AS b, sum(v2 * v2) AS c
      FROM clean WHERE series IS NOT NULL GROUP BY series),
e AS (SELECT *, (a + c) / 2 + sqrt(((a - c) / 2) ^ 2 + b * b) AS lmax FROM s)
SELECT series, n AS n_rows, CASE WHEN lmax > 0 THEN n / lmax END AS max_lr FROM e
