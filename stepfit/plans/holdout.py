"""Choices made by held-out error: when to stop a descent, and which inputs a model needs.

One scan turns each task's test rows, and its train rows block by block, into triangular factors
of ``[X | y]``.  They give every gradient and every squared error exactly, so thousands of epochs
or trial fits per task need no further pass over rows.  A task's factors have at most eleven
times (features + 1)² numbers, whatever its number of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfit.plans.lstsq import r_factors, solve_from_r

#: Errors that differ by less than this share are equal but for rounding.
SAME = 1e-12


def task_factors(rows: DataFrame) -> DataFrame:
    """``task, part, n, r`` for rows of ``task, split, block, features, label``.

    ``part`` is the block of train rows and -1 for the test rows.  Tasks without rows in both are left out.
    """
    part = F.when(F.col("split") == "test", -1).otherwise(F.col("block"))
    found = r_factors(rows.select(F.concat_ws(":", part, "task").alias("grp"), "features", "label"))
    cut = F.instr("grp", ":")
    found = found.select(F.col("grp").substr(cut + 1, F.length("grp")).alias("task"),
                         F.substring_index("grp", ":", 1).cast("int").alias("part"), "n", "r")
    both = found.groupBy("task").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < 0 and high >= 0")
    return found.join(both.select("task"), "task")


def _parts(frame: pd.DataFrame) -> tuple[np.ndarray, int, list[tuple[np.ndarray, int]]]:
    """The test rows' factor and number, and those of each train block in order."""
    width = int(round(len(frame["r"].iloc[0]) ** 0.5))
    parts = [(np.reshape(r, (width, width)), int(n)) for r, n in frame.sort_values("part")[["r", "n"]].itertuples(index=False)]
    return *parts[0], parts[1:]


def early_stopping(factors: DataFrame, rates: DataFrame, patience: int = 10, epochs: int = 1000, gain: float = 0.999) -> DataFrame:
    """Mini-batch descent per task until ``patience`` epochs in a row bring no new best held-out error.

    ``rates`` has ``task, eta``.  An error counts as a new best below ``gain`` times the last one.
    ``losses`` holds the held-out error after every epoch; weights and ``test_mse`` are the best ones.
    """
    def descend(frame: pd.DataFrame) -> pd.DataFrame:
        test, n_test, blocks = _parts(frame)
        eta = frame["eta"].iloc[0]
        moments = [(r[:, :-1].T @ r[:, :-1] * (2 * eta / n), r[:, :-1].T @ r[:, -1] * (2 * eta / n)) for r, n in blocks]
        theta = best_theta = np.zeros(len(test) - 1)
        best, best_epoch, losses = test[:, -1] @ test[:, -1] / n_test, 0, []
        while len(losses) < epochs and len(losses) - best_epoch < patience:
            for c, b in moments:
                theta = theta - (c @ theta - b)
            off = test[:, :-1] @ theta - test[:, -1]
            losses.append(off @ off / n_test)
            if losses[-1] < gain * best:
                best, best_epoch, best_theta = losses[-1], len(losses), theta
        return pd.DataFrame([{"task": frame["task"].iloc[0], "n_train": sum(n for _, n in blocks), "n_test": n_test,
                              "epochs": len(losses), "best_epoch": best_epoch, "test_mse": best, "weights": best_theta, "losses": losses}])

    return factors.join(rates, "task").groupBy("task").applyInPandas(
        descend, "task string, n_train bigint, n_test bigint, epochs int, best_epoch int, test_mse double, "
                 "weights array<double>, losses array<double>")


def forward_selection(factors: DataFrame, gain: float = 0.99) -> DataFrame:
    """Per task, the inputs that lower the held-out error of a least-squares fit most, one at a time.

    An input is added while the error falls to ``gain`` times the last one or less.  Returns ``task,
    n_train, chosen, errors, weights``: the inputs in order, the error after each, and
    the weights of the last fit in the same order.  A task that needs no input has empty arrays.
    """
    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        test, n_test, blocks = _parts(frame)
        train, n_train = np.linalg.qr(np.vstack([r for r, _ in blocks]), mode="r"), sum(n for _, n in blocks)
        chosen, errors, weights = [], [], []
        error = test[:, -1] @ test[:, -1] / n_test
        while len(chosen) < min(len(test) - 1, n_train):
            trials = []
            for j in set(range(len(test) - 1)) - set(chosen):
                inputs = [*chosen, j]
                theta, _, singular = solve_from_r(np.linalg.qr(train[:, [*inputs, -1]], mode="r"), len(inputs))
                if not singular:
                    off = test[:, inputs] @ theta - test[:, -1]
                    trials.append((off @ off / n_test, j, theta))
            least = min((t[0] for t in trials), default=np.inf)
            if not least <= gain * error:
                break
            error, j, theta = min((t for t in trials if t[0] <= least * (1 + SAME)), key=lambda t: t[1])
            chosen, errors, weights = [*chosen, j], [*errors, error], theta
        return pd.DataFrame([{"task": frame["task"].iloc[0], "n_train": n_train, "chosen": chosen, "errors": errors, "weights": weights}])

    return factors.groupBy("task").applyInPandas(
        choose, "task string, n_train bigint, chosen array<int>, errors array<double>, weights array<double>")
