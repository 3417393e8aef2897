SELECT pair_id, CASE WHEN "left" IS NULL OR list_bool_or(list_transform("left", lambda x: x IS NULL)) THEN NULL
  WHEN len("left") = 0 THEN []::DOUBLE[]
  ELSE list_transform("left", lambda x: x / sqrt(list_sum(list_transform("left", lambda y: y * y)) + 1e-8)) END AS result FROM vector_pairs
