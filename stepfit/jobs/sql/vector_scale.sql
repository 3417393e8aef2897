SELECT pair_id, CASE WHEN factor IS NOT NULL THEN list_transform("left", lambda x: x * factor) END AS result FROM vector_pairs
