WITH dims AS (
  SELECT task, arg_max(len, (cnt, -len)) AS d
  FROM (SELECT task, len(features) AS len, count(*) AS cnt FROM example_pairs
        WHERE task IS NOT NULL AND features IS NOT NULL GROUP BY 1, 2)
  GROUP BY task),
nf AS (SELECT run_id, CASE WHEN lower(trim(source)) = 'observations' THEN 2 ELSE d END AS n_features
       FROM training_runs r LEFT JOIN dims ON r.scope = dims.task),
ok AS (SELECT c.* FROM checkpoints c JOIN nf USING (run_id)
       WHERE weights IS NOT NULL AND len(weights) = n_features
         AND list_bool_and(list_transform(weights, lambda x: x IS NOT NULL AND isfinite(x))))
SELECT run_id, arg_max(checkpoint_id, (epoch, block, saved_at, checkpoint_id)) AS checkpoint_id,
  arg_max(epoch, (epoch, block, saved_at, checkpoint_id)) AS epoch, arg_max(block, (epoch, block, saved_at, checkpoint_id)) AS block,
  arg_max(step, (epoch, block, saved_at, checkpoint_id)) AS step, arg_max(saved_at, (epoch, block, saved_at, checkpoint_id)) AS saved_at
FROM ok GROUP BY run_id
