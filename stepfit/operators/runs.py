"""Training-run requests and their checkpoints.

``validate`` checks every requested run and names the first reason it cannot
run.  ``latest_usable_checkpoints`` picks, per run, the checkpoint a restart
continues from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfit.functions.vectors import all_finite, is_finite

# Method names a run may request (after trimming and lower-casing).
KNOWN_METHODS = ["batch", "minibatch", "minibatch_resampled", "sgd", "momentum", "normalized", "adagrad"]
# Tables a run may train on.
KNOWN_SOURCES = ["observations", "example_pairs"]


def validate(runs: DataFrame) -> DataFrame:
    """Adds ``method_norm, source_norm, valid, reason`` to every run."""
    m = F.lower(F.trim(F.col("method")))
    s = F.lower(F.trim(F.col("source")))
    lr, ep, nb, gm, fr = (F.col(c) for c in ("lr", "epochs", "n_blocks", "gamma", "fraction"))
    reason = (F.when(~m.isin(*KNOWN_METHODS), "unknown_method")
              .when(~s.isin(*KNOWN_SOURCES), "unknown_source")
              .when((s == "example_pairs") & F.col("scope").isNull(), "missing_scope")
              .when(~is_finite(lr) | (lr <= 0), "bad_lr")
              .when(ep.isNull() | (ep < 1), "bad_epochs")
              .when(nb.isNotNull() & (nb < 1), "bad_blocks")
              .when((m == "momentum") & (gm.isNull() | ~is_finite(gm) | (gm < 0) | (gm >= 1)), "bad_gamma")
              .when((m == "minibatch_resampled") & (fr.isNull() | ~is_finite(fr) | (fr <= 0)), "bad_fraction"))
    return runs.select("*", m.alias("method_norm"), s.alias("source_norm"),
                       reason.isNull().alias("valid"), reason.alias("reason"))


def run_feature_counts(runs: DataFrame, dims: DataFrame) -> DataFrame:
    """``run_id, n_features``: 2 for observations runs, else the scope task's dimension."""
    s = F.lower(F.trim(F.col("source")))
    j = runs.join(dims.withColumnRenamed("task", "scope"), "scope", "left")
    return j.select("run_id", F.when(s == "observations", F.lit(2)).otherwise(F.col("d")).alias("n_features"))


def latest_usable_checkpoints(checkpoints: DataFrame, runs: DataFrame, dims: DataFrame) -> DataFrame:
    """Per run, its usable checkpoint with the largest (epoch, block), then latest saved_at, then id."""
    nf = run_feature_counts(runs, dims)
    ok = (checkpoints.join(nf, "run_id")
          .where(all_finite(F.col("weights")) & (F.size("weights") == F.col("n_features"))))
    pick = F.max_by(F.struct("checkpoint_id", "epoch", "block", "step", "saved_at", "weights", "velocity", "accum"),
                    F.struct("epoch", "block", "saved_at", "checkpoint_id"))
    return ok.groupBy("run_id").agg(pick.alias("c")).select(
        "run_id", "c.checkpoint_id", "c.epoch", "c.block", "c.step", "c.saved_at", "c.weights", "c.velocity",
        "c.accum")
