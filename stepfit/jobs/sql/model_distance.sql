WITH cur AS (
  SELECT scope, method, arg_max(model_id, (trained_at, model_id)) AS model_id, arg_max(weights, (trained_at, model_id)) AS weights
  FROM models WHERE status = 'ok' AND weights IS NOT NULL
    AND list_bool_and(list_transform(weights, lambda x: x IS NOT NULL AND isfinite(x)))
  GROUP BY scope, method)
SELECT a.scope, a.method AS method_a, b.method AS method_b, a.model_id AS model_a, b.model_id AS model_b,
  sqrt(list_sum(list_transform(list_zip(a.weights, b.weights), lambda p: (p[1] - p[2]) ^ 2))) AS distance
FROM cur a JOIN cur b ON a.scope = b.scope AND a.method < b.method AND len(a.weights) = len(b.weights)
