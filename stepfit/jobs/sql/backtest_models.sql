WITH clean AS (
  SELECT * FROM (
    SELECT obs_id, lower(trim(series)) AS series, v1, v2, w, recorded_at,
           row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at, v1, v2, w, lower(trim(series)) NULLS LAST,
                              recorded_at NULLS LAST) AS rn
    FROM observations WHERE isfinite(v1) AND isfinite(v2) AND isfinite(w))
  WHERE rn = 1 AND series IS NOT NULL AND recorded_at IS NOT NULL),
usable AS (
  SELECT * FROM models
  WHERE status = 'ok' AND len(weights) = 2
    AND list_bool_and(list_transform(weights, lambda x: x IS NOT NULL AND isfinite(x)))),
judged AS (
  SELECT obs_id, any_value(series) AS series, any_value(v1) AS v1, any_value(v2) AS v2, any_value(w) AS w,
         arg_max(model_id, (trained_at, model_id)) AS model_id, arg_max(weights, (trained_at, model_id)) AS weights
  FROM clean JOIN usable ON scope = series AND trained_at <= recorded_at GROUP BY obs_id),
r AS (SELECT model_id, series, v1 * weights[1] + v2 * weights[2] - w AS r FROM judged)
SELECT model_id, series, count(*) AS n_rows, avg(r) AS mean_residual, avg(r * r) AS mse FROM r GROUP BY model_id, series
