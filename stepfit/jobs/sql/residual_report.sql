WITH clean AS (
  SELECT obs_id, lower(trim(series)) AS series, v1, v2, w, recorded_at, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at, v1, v2, w) AS rn
        FROM observations
        WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND w IS NOT NULL
          AND isfinite(v1) AND isfinite(v2) AND isfinite(w))
  WHERE rn = 1),
cur AS (
  SELECT scope, arg_max(model_id, (trained_at, model_id)) AS model_id,
         arg_max(weights, (trained_at, model_id)) AS weights
  FROM models
  WHERE status = 'ok' AND weights IS NOT NULL AND len(weights) = 2
    AND list_bool_and(list_transform(weights, lambda x: x IS NOT NULL AND isfinite(x)))
  GROUP BY scope),
r AS (SELECT series, model_id, v1 * weights[1] + v2 * weights[2] - w AS res FROM clean JOIN cur ON clean.series = cur.scope)
SELECT series, any_value(model_id) AS model_id, count(*) AS n_rows, avg(res) AS mean_residual, avg(res * res) AS mse,
       max(abs(res)) AS max_abs_residual FROM r GROUP BY series
