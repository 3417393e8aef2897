SELECT obs_id, [v1, v2] AS features, w AS label FROM observations
WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND w IS NOT NULL AND isfinite(v1) AND isfinite(v2) AND isfinite(w)
