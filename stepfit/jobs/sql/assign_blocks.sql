SELECT DISTINCT obs_id, CAST(obs_id % 10 AS INTEGER) AS block FROM observations
