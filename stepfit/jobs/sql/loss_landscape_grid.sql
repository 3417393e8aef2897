WITH clean AS (
  SELECT obs_id, lower(trim(series)) AS series, v1, v2, w, recorded_at, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at, v1, v2, w) AS rn
        FROM observations
        WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND w IS NOT NULL
          AND isfinite(v1) AND isfinite(v2) AND isfinite(w))
  WHERE rn = 1),
grid(theta_v1, theta_v2) AS (VALUES (0.0, -1.0),
(0.0, -0.5),
(0.0, 0.0),
(0.0, 0.5),
(0.0, 1.0),
(0.0, 1.5),
(0.0, 2.0),
(0.0, 2.5),
(0.0, 3.0),
(0.5, -1.0),
(0.5, -0.5),
(0.5, 0.0),
(0.5, 0.5),
(0.5, 1.0),
(0.5, 1.5),
(0.5, 2.0),
(0.5, 2.5),
(0.5, 3.0),
(1.0, -1.0),
(1.0, -0.5),
(1.0, 0.0),
(1.0, 0.5),
(1.0, 1.0),
(1.0, 1.5),
(1.0, 2.0),
(1.0, 2.5),
(1.0, 3.0),
(1.5, -1.0),
(1.5, -0.5),
(1.5, 0.0),
(1.5, 0.5),
(1.5, 1.0),
(1.5, 1.5),
(1.5, 2.0),
(1.5, 2.5),
(1.5, 3.0),
(2.0, -1.0),
(2.0, -0.5),
(2.0, 0.0),
(2.0, 0.5),
(2.0, 1.0),
(2.0, 1.5),
(2.0, 2.0),
(2.0, 2.5),
(2.0, 3.0),
(2.5, -1.0),
(2.5, -0.5),
(2.5, 0.0),
(2.5, 0.5),
(2.5, 1.0),
(2.5, 1.5),
(2.5, 2.0),
(2.5, 2.5),
(2.5, 3.0),
(3.0, -1.0),
(3.0, -0.5),
(3.0, 0.0),
(3.0, 0.5),
(3.0, 1.0),
(3.0, 1.5),
(3.0, 2.0),
(3.0, 2.5),
(3.0, 3.0),
(3.5, -1.0),
(3.5, -0.5),
(3.5, 0.0),
(3.5, 0.5),
(3.5, 1.0),
(3.5, 1.5),
(3.5, 2.0),
(3.5, 2.5),
(3.5, 3.0),
(4.0, -1.0),
(4.0, -0.5),
(4.0, 0.0),
(4.0, 0.5),
(4.0, 1.0),
(4.0, 1.5),
(4.0, 2.0),
(4.0, 2.5),
(4.0, 3.0),
(4.5, -1.0),
(4.5, -0.5),
(4.5, 0.0),
(4.5, 0.5),
(4.5, 1.0),
(4.5, 1.5),
(4.5, 2.0),
(4.5, 2.5),
(4.5, 3.0),
(5.0, -1.0),
(5.0, -0.5),
(5.0, 0.0),
(5.0, 0.5),
(5.0, 1.0),
(5.0, 1.5),
(5.0, 2.0),
(5.0, 2.5),
(5.0, 3.0))
SELECT theta_v1, theta_v2, avg((v1 * theta_v1 + v2 * theta_v2 - w) ^ 2) AS mse
FROM grid, clean GROUP BY theta_v1, theta_v2
