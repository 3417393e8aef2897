SELECT scope, method, arg_max(model_id, (trained_at, model_id)) AS model_id,
  arg_max(status, (trained_at, model_id)) AS status, max(trained_at) AS trained_at, count(*) AS versions
FROM models GROUP BY scope, method
