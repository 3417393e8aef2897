SELECT obs_id, series,
  CASE WHEN v1 IS NULL OR v2 IS NULL OR w IS NULL THEN 'null_value' ELSE 'not_finite' END AS reason
FROM observations WHERE NOT (v1 IS NOT NULL AND v2 IS NOT NULL AND w IS NOT NULL AND isfinite(v1) AND isfinite(v2) AND isfinite(w))
