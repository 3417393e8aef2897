SELECT pair_id, CASE WHEN len("left") = len("right") THEN
  CASE WHEN len("left") = 0 THEN 0.0
       WHEN list_bool_or(list_transform(list_zip("left", "right"), lambda p: p[1] IS NULL OR p[2] IS NULL)) THEN NULL
       ELSE list_sum(list_transform(list_zip("left", "right"), lambda p: p[1] * p[2])) END END AS dot FROM vector_pairs
