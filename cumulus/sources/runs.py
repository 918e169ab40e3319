"""Run tables: the layout, validated scans, writes and batch appends.

A run table holds one row per successful run at its peak step.  Its columns are,
in order: an optional ``shard`` (provenance), ``simulation_id``, the inputs of
each mode i (``mode_{i}_N``, ``_mean``, ``_stdev``, ``_kappa``), the ambient
inputs, the run metadata, the peak step, the metrics of each mode and an
optional ``written_at``.  The mode count M is found by probing column names.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cumulus.functions.columns import (
    MAX_MODES,
    MODE_INPUTS,
    MODE_METRICS,
    mode_count,
    modes_in,
    nulls_for_nans,
)

AMBIENT_INPUTS = ("velocity", "initial_temperature", "initial_pressure")
RUN_METADATA = (
    ("initial_vapor_mix_ratio", DoubleType()),
    ("solver", StringType()),
    ("reached_z_max", BooleanType()),
    ("wall_time", DoubleType()),
    ("saturation_temperature", DoubleType()),
    ("saturation_pressure", DoubleType()),
)
APPENDS_AT_ONCE = 16
PEAK_STEP = ("time", "RH", "T", "p", "vapor_mix_ratio", "water_mix_ratio", "S_max")


def run_schema(num_modes: int = MAX_MODES, shard: bool = True, written_at: bool = True) -> StructType:
    """The explicit schema of a run table with ``num_modes`` modes."""
    fields = [StructField("shard", StringType())] if shard else []
    fields.append(StructField("simulation_id", LongType()))
    for i in range(1, num_modes + 1):
        fields += [StructField(f"mode_{i}_{k}", DoubleType()) for k in MODE_INPUTS]
    fields += [StructField(c, DoubleType()) for c in AMBIENT_INPUTS]
    fields += [StructField(c, t) for c, t in RUN_METADATA]
    fields += [StructField(c, DoubleType()) for c in PEAK_STEP]
    for i in range(1, num_modes + 1):
        fields += [StructField(f"mode_{i}_{k}", DoubleType()) for k in MODE_METRICS]
    if written_at:
        fields.append(StructField("written_at", TimestampType()))
    return StructType(fields)


def run_columns(num_modes: int = MAX_MODES, shard: bool = True, written_at: bool = True) -> list[str]:
    return run_schema(num_modes, shard, written_at).fieldNames()


def mode_input_columns(num_modes: int) -> list[str]:
    return [f"mode_{i}_{k}" for i in range(1, num_modes + 1) for k in MODE_INPUTS]


def layout_of(columns: Iterable[str]) -> StructType:
    """The run schema matching ``columns``; raises ValueError if they are not a run table."""
    names = list(columns)
    m = modes_in(names)
    if m == 0:
        raise ValueError("not a run table: no mode_1_N column")
    expected = run_schema(m, shard="shard" in names, written_at="written_at" in names)
    if names != expected.fieldNames():
        missing = [c for c in expected.fieldNames() if c not in names]
        extra = [c for c in names if c not in expected.fieldNames()]
        raise ValueError(f"not a {m}-mode run table: missing {missing}, unexpected {extra}, or out of order")
    return expected


def _csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "nanValue": "NaN",
        "positiveInf": "Inf",
        "negativeInf": "-Inf",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


# Read as null besides an empty cell.  A cell cannot hold it, so a quoted empty string stays one.
_NO_TEXT = "\0"


def read_runs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a run table under an explicit schema built from its header.

    The header (CSV) or footer (Parquet) is checked against the run layout and a
    mismatch is rejected.  NaN in double columns becomes null, and ``num_modes``
    counts the leading modes whose ``mode_{i}_N`` is present.
    """
    if fmt == "parquet":
        schema = layout_of(spark.read.parquet(path).columns)
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        header = spark.read.options(**_csv_options(), nullValue=_NO_TEXT).csv(path).columns
        schema = layout_of(header)
        df = (
            spark.read.options(**_csv_options(), nullValue=_NO_TEXT)
            .option("enforceSchema", "false")
            .schema(schema)
            .csv(path)
        )
    else:
        raise ValueError(f"unknown format {fmt!r}")
    df = nulls_for_nans(df)
    return df.withColumn("num_modes", mode_count(columns=df.columns))


def with_num_modes(df: DataFrame) -> DataFrame:
    return df.withColumn("num_modes", mode_count(columns=df.columns))


def read_shards(runs: DataFrame) -> DataFrame:
    """Per shard: stored rows, distinct ids, id range, largest mode count, first write time."""
    return (
        with_num_modes(runs)
        .groupBy("shard")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("simulation_id").alias("distinct_ids"),
            F.min("simulation_id").alias("min_id"),
            F.max("simulation_id").alias("max_id"),
            F.max("num_modes").cast("int").alias("num_modes"),
            F.min("written_at").alias("written_at"),
        )
    )


def _as_text(df: DataFrame) -> DataFrame:
    """Booleans as True/False, the way the run files spell them."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, BooleanType):
            out.append(
                F.when(F.col(f.name), F.lit("True")).when(~F.col(f.name), F.lit("False")).alias(f.name)
            )
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def write_runs(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite") -> None:
    """Write a run table with a header and no index; by default it replaces the target."""
    if fmt == "csv":
        _as_text(df).write.mode(mode).options(**_csv_options()).csv(path)
    elif fmt == "parquet":
        df.write.mode(mode).parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_written_runs(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read back a table written by :func:`write_runs` under the schema it was written with."""
    if fmt == "csv":
        return spark.read.options(**_csv_options(), nullValue=_NO_TEXT).schema(schema).csv(path)
    return spark.read.schema(schema).parquet(path)


def read_appended(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """All rows of a target of :func:`append_runs`, whose batches lie in folders of their own."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(target)


def _target_max_id(spark: SparkSession, target: str, id_col: str, schema: StructType) -> int | None:
    try:
        existing = read_appended(spark, target, schema)
    except Exception as err:  # a missing target has no ids yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    row = existing.agg(F.max(id_col).alias("m")).collect()[0]
    return row["m"]


def append_runs(
    spark: SparkSession,
    batches: Iterable[Callable[[], DataFrame]],
    target: str,
    schema: StructType,
    stats: Iterable[tuple[int, int | None]],
    id_col: str = "simulation_id",
) -> int:
    """Append batches to a Parquet target, shifting each batch's ids past the target's largest.

    A missing target is created; an empty batch leaves the target unchanged.  Each
    batch is one append job, and ``stats`` gives its rows and largest id.  So all shifts are
    known beforehand, and as batches go to folders of their own below the target, several
    are appended at once.  Returns the number of batches appended.  One caller at a time is
    assumed.
    """
    current = _target_max_id(spark, target, id_col, schema)
    call, shifts = uuid.uuid4().hex[:12], []
    for i, (batch, (n, largest)) in enumerate(zip(batches, stats, strict=True)):
        if n == 0:
            continue
        offset = 0 if current is None else current + 1
        shifts.append((batch, offset, f"{target}/batch-{i:06d}-{call}"))
        if largest is not None:
            current = max(current if current is not None else -1, largest + offset)

    def append(job: tuple[Callable[[], DataFrame], int, str]) -> None:
        batch, offset, folder = job
        batch().withColumn(id_col, F.col(id_col) + F.lit(offset)).write.parquet(folder)

    with ThreadPoolExecutor(APPENDS_AT_ONCE) as pool:
        for _ in pool.map(append, shifts):
            pass
    return len(shifts)
