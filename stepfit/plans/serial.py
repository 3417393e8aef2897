"""Ordered passes whose step is not affine: the normalised-gradient rule.

``θ ← θ − η·g/sqrt(g·g + ε)`` depends non-linearly on θ, so unlike SGD it
cannot be summarised per block ahead of time.  An exact serial chain over the
visiting order is inherently sequential; it is run here without ever moving the
data: the examples are range-partitioned into contiguous, sorted stretches,
converted once to compact NumPy chunks, persisted and checkpointed to shared
storage (so a lost executor only costs a recompute of its chunks), and then each
stretch is folded by one task, chunk by chunk, with ``SparkContext.runJob``, carrying
only the weights (a few numbers per group) from one chunk to the next.  A chunk holds
one Arrow batch of rows at most, so a task's memory does not grow with its stretch.

``mode='average'`` is the block-parallel variant: every block starts each epoch
from the epoch's weights and the epoch's result is the row-weighted mean of the
block results.
"""

from __future__ import annotations

import json
import math
import pickle
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame

from stepfit.plans.affine import ordered
from stepfit.plans.moments_plan import RESULT_SCHEMA
from stepfit.plans.rowtrace import SCHEMA, trace_batch
from stepfit.session import ensure_rdd_checkpoint_dir, ship_package

EPS = 1e-8
# Rows per partition, that is per sequentially folded stretch.
CHUNK_ROWS = 2_000_000
# Blocks per group assumed when sizing the block-averaged chains' partitions.
BLOCKS_GUESS = 10


def _chunk_fn(chain_by_block: bool):
    """Splits each batch of ordered rows at chain boundaries; one binary row per piece of a chain."""
    def fn(batches):
        for rb in batches:
            if rb.num_rows == 0:
                continue
            grp = np.array(rb.column("grp").to_pylist(), dtype=object)
            block, key, y = (rb.column(c).to_numpy(zero_copy_only=False) for c in ("block", "key", "label"))
            f = rb.column("features")
            offs = np.concatenate([[0], np.cumsum(pc.list_value_length(f).to_numpy(zero_copy_only=False))]).astype(np.int64)
            flat, y = f.flatten().to_numpy(zero_copy_only=False), y.astype(np.float64)
            cut = grp[1:] != grp[:-1]
            if chain_by_block:
                cut = cut | (block[1:] != block[:-1])
            starts = np.flatnonzero(np.r_[True, cut])
            out = []
            for s, e in zip(starts, np.r_[starts[1:], len(grp)], strict=True):
                chunk = {"grp": grp[s], "block": block[s:e], "flat": flat[offs[s]:offs[e]], "offs": offs[s:e + 1] - offs[s],
                         "y": y[s:e], "key": key[s:e]}
                out.append((json.dumps([grp[s], int(block[s])] if chain_by_block else [grp[s]]), int(block[s]), int(key[s]), int(e - s),
                            pickle.dumps(chunk, protocol=5)))
            types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)],
                                             names=["chain", "first_block", "first_key", "n", "blob"])
    return fn


def _chunk(blob: bytes) -> dict:
    """A chunk with its numbers in lists, which plain Python steps read fastest."""
    return {k: v.tolist() if isinstance(v, np.ndarray) else v for k, v in pickle.loads(blob).items()}


def _stretches(part: int, rows):
    """``part, chain, first_block, first_key, n`` of each stretch in a partition; its chunks follow each other."""
    found: dict = {}
    for r in rows:
        first = found.setdefault(r["chain"], [r["first_block"], r["first_key"], 0])
        first[2] += r["n"]
    return [(part, chain, *v) for chain, v in found.items()]


def _fold_segment(th, flat, offs, y, s, e, eta):
    """Normalised-gradient steps over rows s..e-1 starting from weights ``th``."""
    d = len(th)
    if d == 2:
        t0, t1 = th
        for k in range(s, e):
            o = offs[k]
            a, b = flat[o], flat[o + 1]
            r = a * t0 + b * t1 - y[k]
            g0, g1 = 2.0 * r * a, 2.0 * r * b
            sc = eta / math.sqrt(g0 * g0 + g1 * g1 + EPS)
            t0, t1 = t0 - sc * g0, t1 - sc * g1
        return [t0, t1]
    t = np.asarray(th, dtype=np.float64)
    for k in range(s, e):
        xi = np.asarray(flat[offs[k]:offs[k + 1]], dtype=np.float64)
        gr = 2.0 * (float(xi @ t) - y[k]) * xi
        t = t - eta * gr / math.sqrt(float(gr @ gr) + EPS)
    return t.tolist()


def _fold_chunk(chunk, st, p, epoch, start_theta):
    """Folds one chunk of a chain into the chain's state ``st`` (theta, step, cur, trace)."""
    g, blocks = chunk["grp"], chunk["block"]
    n = len(blocks)
    i = 0
    while i < n:
        b = blocks[i]
        j = i
        while j < n and blocks[j] == b:
            j += 1
        if epoch == p["start_epoch"] and p["after_block"] is not None and b <= p["after_block"]:
            i = j
            continue
        if st["cur"] is not None and st["cur"] != b and st["theta"] is not None:
            st["trace"].append((g, epoch, st["cur"], st["step"], list(st["theta"])))
        st["cur"] = b
        if st["theta"] is None:
            st["theta"] = list(start_theta) if start_theta is not None else [0.0] * (chunk["offs"][i + 1] - chunk["offs"][i])
        st["theta"] = _fold_segment(st["theta"], chunk["flat"], chunk["offs"], chunk["y"], i, j, p["lr"])
        st["step"] += j - i
        st["rows"] += j - i
        i = j
    return st


def _run_wave(it, ctx):
    """Task body: folds this partition's stretches that belong to the current wave."""
    todo = ctx["todo"].get(TaskContext.get().partitionId(), ())
    out = {}
    for row in it:
        chain = row["chain"]
        if chain in todo:
            g = json.loads(chain)[0]
            out[chain] = _fold_chunk(_chunk(row["blob"]), out.get(chain, ctx["states"][chain]), ctx["params"][g], ctx["epoch"],
                                     ctx["start"][g])
    return [out]


def _row_weights(starts, params):
    """For mapInArrow over chunks: the weights after every row, from the weights that enter a stretch in each epoch."""
    def fn(batches):
        current, states = None, {}
        for rb in batches:
            for place, blob in zip(rb.column("place").to_pylist(), rb.column("blob"), strict=True):
                if place != current:
                    current, states = place, dict(starts.value.get(place, []))
                chunk = _chunk(blob.as_py())
                p = params.get(chunk["grp"])
                blocks = np.array(chunk["block"])
                cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
                for epoch, th in states.items():
                    for s, e in zip(cuts[:-1], cuts[1:], strict=True):
                        if epoch == p["start_epoch"] and p["after_block"] is not None and blocks[s] <= p["after_block"]:
                            continue
                        th = th or [0.0] * (chunk["offs"][s + 1] - chunk["offs"][s])
                        out = []
                        for i in range(s, e):
                            th = _fold_segment(th, chunk["flat"], chunk["offs"], chunk["y"], i, i + 1, p["lr"])
                            out.append(th)
                        yield trace_batch(chunk["grp"], int(blocks[s]), np.array(chunk["key"][s:e]), [epoch], np.array(out)[:, None])
                    states[epoch] = th
    return fn


def fit_serial(examples: DataFrame, d: int, params: dict, mode: str = "serial",
               n_partitions: int | None = None, row_trace=None) -> DataFrame:
    """Normalised-gradient rule per group; ``params`` maps grp -> Params (method 'normalized').

    A chain is a group (serial) or a (group, block) pair (block-averaged).  Its
    rows are cut into stretches at partition boundaries; wave j folds the j-th
    stretch of every chain, all chains in parallel, so the number of sequential
    jobs per epoch is the largest number of stretches of any one chain.

    ``row_trace``, a function taking a DataFrame (e.g. a table writer), receives the weights after
    every single update (``grp, epoch, block, key, weights``); all stretches expand in parallel.
    """
    spark = examples.sparkSession
    sc = spark.sparkContext
    ensure_rdd_checkpoint_dir(spark)
    ship_package(spark)
    # The count, the range-boundary sample and the chunk build all read the input: compute it once.
    examples = examples.select("grp", "block", "key", "features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    if n_partitions is None:
        # Each stretch is folded by one task: partitions keep a task's share bounded, and
        # independent chains (groups, or groups x blocks) get their own tasks where possible.
        chains = len(params) * (BLOCKS_GUESS if mode == "average" else 1)
        n_partitions = max(math.ceil(examples.count() / CHUNK_ROWS),
                           min(chains, sc.defaultParallelism), 1)
    src = ordered(examples, n_partitions=n_partitions)
    chunks = src.mapInArrow(_chunk_fn(mode == "average"),
                            "chain string, first_block int, first_key long, n long, blob binary").rdd
    chunks.persist(StorageLevel.MEMORY_AND_DISK)
    chunks.checkpoint()
    # Stretch directory: chain -> its stretches, in order (bounded by stretches).
    meta = chunks.mapPartitionsWithIndex(_stretches).collect()
    examples.unpersist()
    by_chain: dict = {}
    for part, chain, fb, fk, n in meta:
        by_chain.setdefault(chain, []).append((fb, fk, part, n))
    rows_per_grp: Counter = Counter()
    for chain, items in by_chain.items():
        items.sort()
        rows_per_grp[json.loads(chain)[0]] += sum(n for *_, n in items)
    n_waves = max((len(v) for v in by_chain.values()), default=0)
    pp = {g: {"lr": float(params[g].lr), "epochs": int(params[g].epochs), "start_epoch": params[g].start_epoch,
              "after_block": params[g].after_block} for g in rows_per_grp if g in params}
    chains = {c: v for c, v in by_chain.items() if json.loads(c)[0] in pp}
    current = {g: (list(params[g].init) if params[g].init is not None else None) for g in pp}
    step = {g: int(params[g].step0) for g in pp}
    rows_out: list[tuple] = []
    max_epochs = max([p["epochs"] for p in pp.values()], default=0)
    first_epoch = min([p["start_epoch"] for p in pp.values()], default=1)
    # Weights that enter each stretch in each epoch, by partition and chain.
    entered: dict = {}
    for epoch in range(first_epoch, max_epochs + 1):
        live = {c: v for c, v in chains.items() if pp[json.loads(c)[0]]["start_epoch"] <= epoch
                <= pp[json.loads(c)[0]]["epochs"]}
        states = {}
        for c in live:
            g = json.loads(c)[0]
            states[c] = {"theta": None if mode == "average" else current[g], "cur": None, "trace": [], "rows": 0,
                         "step": step[g] if mode != "average" else 0}
        for w in range(n_waves):
            todo: dict = {}
            for c, items in live.items():
                if w < len(items):
                    todo.setdefault(items[w][2], set()).add(c)
            if not todo:
                continue
            for part, chosen in todo.items():
                for c in chosen:
                    entering = states[c]["theta"] if states[c]["theta"] is not None else current[json.loads(c)[0]]
                    entered.setdefault(f"{part} {c}", []).append((epoch, entering))
            ctx = {"todo": todo, "states": {c: states[c] for p_ in todo.values() for c in p_},
                   "params": pp, "epoch": epoch, "start": current}
            for out in sc.runJob(chunks, lambda it, c=ctx: _run_wave(it, c), sorted(todo)):
                states.update(out)
        trace = []
        for c, st in states.items():
            if st["cur"] is not None and st["theta"] is not None:
                st["trace"].append((json.loads(c)[0], epoch, st["cur"], st["step"], list(st["theta"])))
            trace.extend(st["trace"])
        if mode == "average":
            for g in pp:
                parts = [(st["rows"], st["theta"]) for c, st in states.items()
                         if json.loads(c)[0] == g and st["theta"] is not None and st["rows"]]
                tot = sum(n for n, _ in parts)
                if tot:
                    current[g] = list(np.sum([n * np.asarray(t) for n, t in parts], axis=0) / tot)
                    step[g] += tot
            # Blocks run side by side, so each block's trace row carries the epoch's final step.
            trace = [(g, e, b, step[g], th) for g, e, b, _, th in trace]
        else:
            for c, st in states.items():
                g = json.loads(c)[0]
                if st["theta"] is not None:
                    current[g] = st["theta"]
                step[g] = st["step"]
        for g, e, b, s_, th in sorted(trace, key=lambda t: (t[0], t[1], t[2])):
            rows_out.append((g, "trace", int(e), int(b), int(s_), [float(v) for v in th], None, None, None))
    for g in pp:
        if current[g] is None:
            continue
        th = np.asarray(current[g], dtype=np.float64)
        rows_out.append((g, "final", None, None, int(step.get(g, 0)), th.tolist(), None, int(rows_per_grp[g]),
                         "ok" if np.all(np.isfinite(th)) else "diverged"))
    if row_trace:
        places = chunks.mapPartitionsWithIndex(lambda i, it: ((f"{i} {r['chain']}", r["blob"]) for r in it))
        row_trace(spark.createDataFrame(places, "place string, blob binary").mapInArrow(_row_weights(sc.broadcast(entered), pp), SCHEMA))
    chunks.unpersist()
    return spark.createDataFrame(rows_out, RESULT_SCHEMA)
