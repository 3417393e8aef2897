SELECT run_id, lower(trim(method)) AS method_norm, reason IS NULL AS valid, reason FROM (
SELECT run_id, method, CASE
  WHEN lower(trim(method)) NOT IN ('batch','minibatch','minibatch_resampled','sgd','momentum','normalized','adagrad') THEN 'unknown_method'
  WHEN lower(trim(source)) NOT IN ('observations','example_pairs') THEN 'unknown_source'
  WHEN lower(trim(source)) = 'example_pairs' AND scope IS NULL THEN 'missing_scope'
  WHEN lr IS NULL OR NOT isfinite(lr) OR lr <= 0 THEN 'bad_lr'
  WHEN epochs IS NULL OR epochs < 1 THEN 'bad_epochs'
  WHEN n_blocks IS NOT NULL AND n_blocks < 1 THEN 'bad_blocks'
  WHEN lower(trim(method)) = 'momentum' AND (gamma IS NULL OR NOT isfinite(gamma) OR gamma < 0 OR gamma >= 1) THEN 'bad_gamma'
  WHEN lower(trim(method)) = 'minibatch_resampled' AND (fraction IS NULL OR NOT isfinite(fraction) OR fraction <= 0) THEN 'bad_fraction'
END AS reason FROM training_runs)
