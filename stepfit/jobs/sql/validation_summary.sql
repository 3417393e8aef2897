WITH clean AS (
  SELECT obs_id, lower(trim(series)) AS series, v1, v2, w, recorded_at, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at, v1, v2, w) AS rn
        FROM observations
        WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND w IS NOT NULL
          AND isfinite(v1) AND isfinite(v2) AND isfinite(w))
  WHERE rn = 1),
raw AS (SELECT lower(trim(series)) AS series, count(*) AS n_rows,
          count(*) FILTER (WHERE v1 IS NULL OR v2 IS NULL OR w IS NULL) AS null_rows,
          count(*) FILTER (WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND w IS NOT NULL
                           AND NOT (isfinite(v1) AND isfinite(v2) AND isfinite(w))) AS nonfinite_rows,
          count(*) - count(DISTINCT obs_id) AS repeat_rows
        FROM observations GROUP BY 1),
c AS (SELECT series, count(*) AS clean_rows FROM clean GROUP BY 1)
SELECT raw.series, n_rows, null_rows, nonfinite_rows, repeat_rows, coalesce(clean_rows, 0) AS clean_rows
FROM raw LEFT JOIN c ON raw.series IS NOT DISTINCT FROM c.series
