"""stepfit: least-squares linear models trained by gradient descent on Spark tables.

The library turns tables into labelled examples, splits and resamples them
reproducibly, computes vector arithmetic and gradients as column expressions and
aggregates, and fits models by batch, mini-batch, stochastic, momentum,
normalised-gradient or Adagrad updates.  Work over rows always runs on
executors; only model-sized state (weights, small per-block summaries) is ever
combined on the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
