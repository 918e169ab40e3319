"""Experiment designs: unpacking, unit decoding, sweeps and worker shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import MODE_INPUTS
from cumulus.functions.physics import vapor_mix_ratio

AMBIENT_NAMES = ("velocity", "initial_temperature", "initial_pressure")


def well_formed(designs: DataFrame) -> DataFrame:
    """Distinct designs whose params hold 4 values per mode plus three ambient values."""
    return designs.dropDuplicates(["run_id"]).where(F.size("params") == F.col("num_modes") * 4 + 3)


def unpack_design(designs: DataFrame) -> DataFrame:
    """One row per (run_id, mode): that mode's four entries and the three ambient entries."""
    d = well_formed(designs)
    modes = F.sequence(F.lit(1), F.col("num_modes"))
    exploded = d.select("run_id", "params", "log_units", F.explode(modes).alias("mode"))

    def at(k: int) -> Column:
        return F.element_at("params", (F.col("mode") - 1) * 4 + k)

    return exploded.select(
        "run_id",
        F.col("mode").cast("int").alias("mode"),
        at(1).alias("a"),
        at(2).alias("b"),
        at(3).alias("c"),
        at(4).alias("k"),
        F.element_at("params", -3).alias("v"),
        F.element_at("params", -2).alias("temperature"),
        F.element_at("params", -1).alias("pressure"),
        "log_units",
    )


def _mode_values(k: int) -> Column:
    """The k-th entry (1-based) of every mode, in mode order."""
    idx = F.sequence(F.lit(0), F.col("num_modes") - 1)
    return F.transform(idx, lambda i: F.element_at("params", i * 4 + k))


def decode_units(designs: DataFrame) -> DataFrame:
    """Per run: N, mean, stdev, kappa arrays and updraft, temperature, pressure in SI units.

    With log units, a = log10(N * mean), b = log10(mean) and v = log10(velocity).
    """
    d = well_formed(designs)
    log = F.col("log_units")
    a, b, c, k = (_mode_values(i) for i in (1, 2, 3, 4))
    mean_log = F.transform(b, lambda x: F.pow(F.lit(10.0), x))
    n_log = F.zip_with(a, mean_log, lambda x, m: F.pow(F.lit(10.0), x) / m)
    v = F.element_at("params", -3)
    return d.select(
        "run_id",
        F.when(log, n_log).otherwise(a).alias("N"),
        F.when(log, mean_log).otherwise(b).alias("mean"),
        c.alias("stdev"),
        k.alias("kappa"),
        F.when(log, F.pow(F.lit(10.0), v)).otherwise(v).alias("velocity"),
        F.element_at("params", -2).alias("initial_temperature"),
        F.element_at("params", -1).alias("initial_pressure"),
    )


def with_vapor_ratio(designs: DataFrame, rh: float = 1.0) -> DataFrame:
    """Initial water-vapour mixing ratio of a parcel at relative humidity ``rh``."""
    d = well_formed(designs)
    t, p = F.element_at("params", -2), F.element_at("params", -1)
    return d.select(
        "run_id",
        t.alias("initial_temperature"),
        p.alias("initial_pressure"),
        vapor_mix_ratio(t, p, rh).alias("initial_vapor_mix_ratio"),
    )


def wide_inputs(decoded: DataFrame, max_modes: int = 4, keep: Sequence[str] = ("run_id",)) -> DataFrame:
    """Decoded designs as wide ``mode_{i}_{N,mean,stdev,kappa}`` columns, beside the columns ``keep``."""
    safe = [
        F.when(F.size(k) >= i, F.element_at(F.col(k), i)).alias(f"mode_{i}_{k}")
        for i in range(1, max_modes + 1)
        for k in MODE_INPUTS
    ]
    return decoded.select(*keep, *safe, *AMBIENT_NAMES)


def param_names(num_modes: Column) -> Column:
    """Entry names of a natural-units parameter vector, in order."""
    per_mode = F.transform(
        F.sequence(F.lit(1), num_modes),
        lambda i: F.array(*[F.concat(F.lit("mode_"), i.cast("string"), F.lit(f"_{k}")) for k in MODE_INPUTS]),
    )
    return F.concat(F.flatten(per_mode), F.array(*[F.lit(a) for a in AMBIENT_NAMES]))


def axis_sweep(sweeps: DataFrame) -> DataFrame:
    """Every point of every sweep: one input varied, linearly or geometrically, the rest at base.

    Endpoints are set exactly to lo and hi.
    """
    pts = sweeps.select("*", F.explode(F.sequence(F.lit(0), F.col("points") - 1)).alias("point"))
    last = F.col("points") - 1
    f = F.try_divide(F.col("point").cast("double"), last.cast("double"))
    lo, hi = F.col("lo"), F.col("hi")
    inner = F.when(F.col("spacing") == "geometric", lo * F.pow(F.try_divide(hi, lo), f)).otherwise(lo + f * (hi - lo))
    value = F.when(F.col("point") == 0, lo).when(F.col("point") == last, hi).otherwise(inner)
    names = param_names(F.col("num_modes"))
    params = F.transform(
        F.arrays_zip(F.col("base_params").alias("x"), names.alias("name")),
        lambda e: F.when(e["name"] == F.col("axis"), F.col("_value")).otherwise(e["x"]),
    )
    with_value = pts.withColumn("_value", value)
    return with_value.select(
        "profile", F.col("point").cast("int").alias("point"), "axis", F.col("_value").alias("value"), params.alias("params")
    )


def pending_profiles(sweeps: DataFrame, runs: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Sweeps whose output shard (profile + suffix) has no row yet; a partial shard counts as done."""
    done = runs.select(F.col("shard")).distinct()
    keyed = sweeps.withColumn("_shard", F.concat(F.col("profile"), F.lit(suffix)))
    return keyed.join(done, keyed["_shard"] == done["shard"], "left_anti").drop("_shard")


def shard_of_rank(rank: Column, n: Column, k: int) -> Column:
    """1-based batch of a 0-based rank when n items are cut into k contiguous batches.

    The first n mod k batches hold floor(n / k) + 1 items, the rest floor(n / k).
    """
    q = F.floor(n / F.lit(k))
    rem = n - q * F.lit(k)
    big = rem * (q + 1)
    return (
        F.when(rank < big, F.floor(rank / (q + 1)) + 1)
        .otherwise(rem + F.floor((rank - big) / q) + 1)
        .cast("int")
    )


def sweep_columns() -> Sequence[str]:
    return ("profile", "point", "axis", "value", "params")


# Latin-hypercube bounds of one mode's design entries, in design order:
# log10(N * mean) in m^-2, log10(mean) in m, stdev, kappa.
MODE_BOUNDS = ((-3.0, 3.0), (-9.0, -5.0), (1.2, 3.0), (0.0, 1.5))
# Then log10(velocity) in m/s, initial temperature in K, initial pressure in Pa.
AMBIENT_BOUNDS = ((-2.0, 1.0), (248.0, 310.0), (50000.0, 105000.0))
POINT_CHUNK = 100_000


def _bound(dim: Column, num_modes: Column, which: int) -> Column:
    """Lower (which=0) or upper (which=1) bound of design entry ``dim``."""
    mode_part = F.lit(None).cast("double")
    for k, b in enumerate(MODE_BOUNDS):
        mode_part = F.when(dim % 4 == k, F.lit(b[which])).otherwise(mode_part)
    amb = F.lit(None).cast("double")
    for k, b in enumerate(AMBIENT_BOUNDS):
        amb = F.when(dim - num_modes * 4 == k, F.lit(b[which])).otherwise(amb)
    return F.when(dim < num_modes * 4, mode_part).otherwise(amb)


def latin_hypercube(plans: DataFrame, seed: int = 42, buckets: int = 1024) -> DataFrame:
    """A Latin-hypercube design per plan row (campaign, num_modes, n), in log units.

    Every dimension's n strata each get exactly one point: a point's stratum in
    a dimension is its rank under a seeded hash, found per (campaign, dim) by
    bucketing the hash, ranking inside buckets and adding per-bucket offsets,
    so no task ranks a whole campaign.  Within its stratum the point takes a
    seeded jitter; the unit value is scaled to the bounds.  Points are spread
    over tasks in chunks before they are expanded.
    """
    from cumulus.operators.sampling import seeded_uniform

    chunks = plans.select(
        "campaign", "num_modes", "n",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / F.lit(POINT_CHUNK)).cast("long"))).alias("_chunk"),
    ).repartition("campaign", "_chunk")
    start = F.col("_chunk") * F.lit(POINT_CHUNK)
    points = chunks.select(
        "campaign", "num_modes", "n",
        F.explode(F.sequence(start, F.least(F.col("n"), start + F.lit(POINT_CHUNK)) - 1)).alias("point"),
    )
    cells = points.select("*", F.explode(F.sequence(F.lit(0), F.col("num_modes") * 4 + 2)).alias("dim"))
    u = seeded_uniform(seed, F.col("campaign"), F.col("dim"), F.col("point"))
    keyed = cells.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * F.lit(buckets)).cast("int"))
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("campaign", "dim", "_b").orderBy("_u", "point")) - 1
    )
    counts = keyed.groupBy("campaign", "dim", "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("campaign", "dim").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("campaign", "dim", "_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    ranked = local.join(offsets, ["campaign", "dim", "_b"])
    jitter = seeded_uniform(seed + 1, F.col("campaign"), F.col("dim"), F.col("point"))
    unit = (F.col("_off") + F.col("_local") + jitter) / F.col("n")
    lo, hi = _bound(F.col("dim"), F.col("num_modes"), 0), _bound(F.col("dim"), F.col("num_modes"), 1)
    valued = ranked.select("campaign", "num_modes", "point", "dim", (lo + unit * (hi - lo)).alias("value"))
    vectors = valued.groupBy("campaign", "num_modes", "point").agg(
        F.sort_array(F.collect_list(F.struct("dim", "value"))).alias("_v")
    )
    return vectors.select(
        "campaign",
        F.col("point").cast("long").alias("point"),
        F.col("num_modes").cast("int").alias("num_modes"),
        F.col("_v.value").alias("params"),
        F.lit(True).alias("log_units"),
    )
