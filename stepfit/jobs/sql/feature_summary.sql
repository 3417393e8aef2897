WITH dims AS (
  SELECT task, arg_max(len, (cnt, -len)) AS d
  FROM (SELECT task, len(features) AS len, count(*) AS cnt FROM example_pairs
        WHERE task IS NOT NULL AND features IS NOT NULL GROUP BY 1, 2)
  GROUP BY task),
valid AS (
  SELECT DISTINCT ON (example_id) example_id, e.task, features, label
  FROM example_pairs e JOIN dims USING (task)
  WHERE label IS NOT NULL AND isfinite(label) AND features IS NOT NULL AND len(features) = d
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))),
c AS (SELECT task, unnest(range(len(features))) AS feature_index, unnest(features) AS x FROM valid)
SELECT task, CAST(feature_index AS INTEGER) AS feature_index, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS sd, min(x) AS min, max(x) AS max
FROM c GROUP BY task, feature_index
