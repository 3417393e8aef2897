SELECT pair_id, CASE WHEN len("left") = len("right")
  THEN list_transform(list_zip("left", "right"), lambda p: p[1] + p[2]) END AS result FROM vector_pairs
