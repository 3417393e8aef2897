"""Jobs that train the runs requested in ``training_runs``.

The driver reads the settings of a bounded group of runs at a time, and never the
training data.  All runs of one method family in a group train together in one
distributed job: the run id becomes the group key, so e.g. every SGD run shares one
ordered pass.  Trained families are saved at once, so a stopped job goes on from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import islice

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepfit.functions.sampling import poisson_inverse_by_mean, seeded_uniform
from stepfit.jobs.common import clean_obs, publish
from stepfit.operators.blocks import block_of
from stepfit.operators.cleaning import task_dimensions, valid_examples
from stepfit.operators.runs import latest_usable_checkpoints, validate
from stepfit.plans import fit as fitting
from stepfit.plans.affine import affine_summaries, train_affine
from stepfit.plans.moments_plan import RESULT_SCHEMA, Params, block_moments, train_moments
from stepfit.plans.serial import fit_serial
from stepfit.session import table_root
from stepfit.sources.store import list_versions, modified, write_version
from stepfit.sources.tables import read_example_pairs, read_table

#: Runs whose settings the driver holds at a time; every such group is trained and saved before the next.
RUNS_AT_ONCE = 1000
#: Methods whose runs train together; those of the first family share their block moments.
FAMILIES = (("batch", "minibatch", "adagrad"), ("minibatch_resampled",), ("sgd",), ("momentum",), ("normalized",))


def validate_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(read_table(spark, data_dir, "training_runs")).select("run_id", "method_norm", "valid", "reason")


def latest_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "training_runs")
    dims = task_dimensions(read_example_pairs(spark, data_dir))
    ck = latest_usable_checkpoints(read_table(spark, data_dir, "checkpoints"), runs, dims)
    return ck.select("run_id", "checkpoint_id", "epoch", "block", "step", "saved_at")


def _sources(spark, data_dir) -> dict:
    """Clean observations and valid example pairs, each computed once and shared by all runs."""
    clean = clean_obs(spark, data_dir, extra=("series",)).select(
        "series", F.col("obs_id").alias("key"), F.array("v1", "v2").alias("features"), F.col("w").alias("label"))
    valid = valid_examples(read_example_pairs(spark, data_dir)).select(
        "task", F.col("example_id").alias("key"), "features", "label")
    return {"observations": clean.persist(StorageLevel.MEMORY_AND_DISK),
            "example_pairs": valid.persist(StorageLevel.MEMORY_AND_DISK)}


def _run_examples(spark, data_dir, runs: list[dict], sources: dict) -> DataFrame:
    """Training rows of every run, keyed by ``grp = run_id``, with per-run blocks."""
    parts = []
    obs_runs = [r for r in runs if r["source_norm"] == "observations"]
    pair_runs = [r for r in runs if r["source_norm"] == "example_pairs"]
    if obs_runs:
        clean = sources["observations"]
        scoped = [r for r in obs_runs if r["scope"] is not None]
        unscoped = [r for r in obs_runs if r["scope"] is None]
        if scoped:
            rs = spark.createDataFrame([(r["run_id"], r["scope"], r["n_blocks"]) for r in scoped],
                                       "run_id long, scope string, nb int")
            parts.append(clean.join(rs, clean["series"] == rs["scope"]).select("run_id", "nb", "key", "features",
                                                                               "label"))
        if unscoped:
            # Each whole-table run needs every row once: replicate rows per run without a join.
            tag = F.explode(F.array(*[F.struct(F.lit(r["run_id"]).cast("long").alias("run_id"),
                                               F.lit(r["n_blocks"]).cast("int").alias("nb")) for r in unscoped]))
            parts.append(clean.select(tag.alias("t"), "key", "features", "label").select(
                "t.run_id", "t.nb", "key", "features", "label"))
    if pair_runs:
        valid = sources["example_pairs"]
        rs = spark.createDataFrame([(r["run_id"], r["scope"], r["n_blocks"]) for r in pair_runs],
                                   "run_id long, scope string, nb int")
        parts.append(valid.join(rs, valid["task"] == rs["scope"]).select("run_id", "nb", "key", "features", "label"))
    if not parts:
        return None
    ex = parts[0]
    for p in parts[1:]:
        ex = ex.unionByName(p)
    return ex.select(F.col("run_id").cast("string").alias("grp"), "key", block_of(F.col("key"), F.col("nb")).alias(
        "block"), "features", "label")


def _params(r: dict) -> Params:
    """Settings of a run, which starts from its ``checkpoint`` if it has one."""
    ck = r.get("checkpoint")
    p = Params(method=r["method_norm"], lr=float(r["lr"]), epochs=int(r["epochs"]),
               gamma=float(r["gamma"]) if r["gamma"] is not None else 0.0)
    if ck is not None:
        p.init = list(ck["weights"])
        state = ck["velocity"] if p.method == "momentum" else ck["accum"] if p.method == "adagrad" else None
        p.init_state = list(state) if state is not None else None
        p.start_epoch = int(ck["epoch"])
        p.after_block = int(ck["block"])
        p.step0 = int(ck["step"])
    return p


def _moments(spark, data_dir, runs: list[dict], sources: dict, expand=None, **columns) -> DataFrame:
    """Block moments of the runs' rows, after ``expand`` if given."""
    # Observation runs have two features (JVM sums); example-pair tasks vary (NumPy on Arrow).
    parts = []
    for src, d in (("observations", 2), ("example_pairs", None)):
        chosen = [r for r in runs if r["source_norm"] == src]
        if chosen:
            ex = _run_examples(spark, data_dir, chosen, sources)
            parts.append(block_moments(expand(ex) if expand else ex, d, **columns))
    return reduce(DataFrame.unionByName, parts)


def _train_resampled(spark, data_dir, runs: list[dict], params: dict, sources: dict) -> DataFrame:
    cfg = spark.createDataFrame(
        [(str(r["run_id"]), int(r["epochs"]), int(r["seed"] if r["seed"] is not None else 0), float(r["fraction"]))
         for r in runs], "grp string, epochs int, seed long, fraction double")

    def drawn(ex: DataFrame) -> DataFrame:
        x = ex.join(F.broadcast(cfg), "grp").select("*", F.explode(F.sequence(F.lit(1), F.col("epochs"))).alias("epoch"))
        x = x.withColumn("_u", seeded_uniform(F.col("seed"), F.col("epoch"), F.col("key")))
        draws = poisson_inverse_by_mean(F.col("_u"), F.col("fraction"), [float(r["fraction"]) for r in runs])
        return x.withColumn("draws", draws).where(F.col("draws") > 0).drop("_u")

    n_rows = _run_examples(spark, data_dir, runs, sources).groupBy("grp").agg(F.count(F.lit(1)).alias("n_rows"))
    moments = _moments(spark, data_dir, runs, sources, drawn, weight_col="draws", epoch_col="epoch")
    return train_moments(moments, None, params, n_rows=n_rows)


def _train_family(spark, data_dir, runs: list[dict], sources: dict) -> DataFrame:
    """Trains runs of one entry of ``FAMILIES``."""
    method = runs[0]["method_norm"]
    if method in FAMILIES[0]:
        return _train_shared_moments(spark, data_dir, runs, sources)
    params = {str(r["run_id"]): _params(r) for r in runs}
    if method == "minibatch_resampled":
        return _train_resampled(spark, data_dir, runs, params, sources)
    ex = _run_examples(spark, data_dir, runs, sources)
    if method == "normalized":
        return fit_serial(ex, None, params)
    cfg = spark.createDataFrame([(g, float(p.lr), p.gamma if method == "momentum" else 0.0) for g, p in params.items()],
                                "grp string, eta double, gamma double")
    return train_affine(affine_summaries(ex.join(F.broadcast(cfg), "grp"), method, None), method, None, params)


def _data_key(r: dict) -> tuple:
    return (r["source_norm"], r["scope"], int(r["n_blocks"]))


def _train_shared_moments(spark, data_dir, runs: list[dict], sources: dict) -> DataFrame:
    """Batch, mini-batch and Adagrad runs, with one moments scan per distinct training set.

    Runs that read the same rows with the same block count differ only in their
    settings, and their block moments are identical: each distinct
    (source, scope, blocks) is aggregated once and the runs replay on it.
    """
    keys = sorted({_data_key(r) for r in runs}, key=repr)
    index = {k: i for i, k in enumerate(keys)}
    sets = [{"run_id": i, "source_norm": k[0], "scope": k[1], "n_blocks": k[2]} for k, i in index.items()]
    owners = spark.createDataFrame([(str(index[_data_key(r)]), str(r["run_id"])) for r in runs],
                                   "grp string, run string")
    per_run = (_moments(spark, data_dir, sets, sources).join(owners, "grp").drop("grp")
               .withColumnRenamed("run", "grp"))
    return train_moments(per_run, None, {str(r["run_id"]): _params(r) for r in runs})


def _groups(requests: DataFrame) -> Iterator[list[dict]]:
    """The requests in groups of at most ``RUNS_AT_ONCE``, by run id."""
    rows = requests.orderBy("run_id").toLocalIterator()
    while chunk := [r.asDict() for r in islice(rows, RUNS_AT_ONCE)]:
        for r in chunk:
            r["n_blocks"] = r["n_blocks"] if r["n_blocks"] is not None else 10
        yield chunk


def _newest(spark, name: str) -> str:
    """Name of the newest version of a table, or an empty string; later versions have larger names."""
    return ([""] + list_versions(spark, table_root(spark), name))[-1].rsplit("/", 1)[-1]


def _train_and_save(spark, data_dir, requests: DataFrame, tag: str) -> DataFrame:
    """Trains the requested runs and publishes ``run_checkpoints_<tag>`` and ``run_models_<tag>``.

    Each method family is saved as soon as it is trained.  If the job is stopped, the next
    call with the same requests on the same input files takes saved families as they are
    and trains the others.  After a job has published its models, the next one starts anew.
    """
    root, finished = table_root(spark), _newest(spark, f"run_models_{tag}")
    inputs = [modified(spark, f"{data_dir.rstrip('/')}/{t}.parquet") for t in ("observations", "example_pairs")]
    sources, paths = None, []
    for group in _groups(requests):
        for family in FAMILIES:
            runs = [r for r in group if r["method_norm"] in family]
            if not runs:
                continue
            name = f"run_progress_{tag}/{sha256(repr((data_dir, inputs, runs)).encode()).hexdigest()}"
            if _newest(spark, name) <= finished:
                sources = sources or _sources(spark, data_dir)
                method_of = F.create_map(*[F.lit(x) for r in runs for x in (str(r["run_id"]), r["method_norm"])])
                trained = _train_family(spark, data_dir, runs, sources)
                write_version(trained.withColumn("method", method_of[F.col("grp")]), root, name)
            paths.append(list_versions(spark, root, name)[-1])
    for cached in (sources or {}).values():
        cached.unpersist()
    schema = T.StructType([*RESULT_SCHEMA.fields, T.StructField("method", T.StringType())])
    res = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    res = res.withColumn("run_id", F.col("grp").cast("long"))
    publish(res.where("kind = 'trace'").select("run_id", "epoch", "block", "step", "weights", "state"),
            f"run_checkpoints_{tag}")
    final = res.where("kind = 'final'")
    publish(final.select("run_id", "method", "weights", "n_rows", "status"), f"run_models_{tag}")
    return fitting.long_weights(final, ["run_id", "status"]).select("run_id", "feature_index", "weight", "status")


def _valid_runs(spark, data_dir) -> DataFrame:
    return validate(read_table(spark, data_dir, "training_runs")).where("valid")


def run_configured_trainings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains every valid requested run from zero; publishes models, traces and rejected runs."""
    publish(validate(read_table(spark, data_dir, "training_runs")).where(~F.col("valid")), "rejected_runs")
    return _train_and_save(spark, data_dir, _valid_runs(spark, data_dir), "configured")


def resume_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continues every valid run that has a usable checkpoint from that checkpoint."""
    dims = task_dimensions(read_example_pairs(spark, data_dir))
    latest = latest_usable_checkpoints(read_table(spark, data_dir, "checkpoints"),
                                       read_table(spark, data_dir, "training_runs"), dims)
    latest = latest.select("run_id", F.struct("epoch", "block", "step", "weights", "velocity", "accum").alias("checkpoint"))
    return _train_and_save(spark, data_dir, _valid_runs(spark, data_dir).join(latest, "run_id"), "resumed")
