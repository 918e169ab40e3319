"""Online peak detection: emit each run's peak row once, when its stop rule fires.

Steps of a run may arrive in any order and more than once.  A run is judged in step
order: a step is used as soon as all before it have come, and one that comes ahead of a
gap waits in the run's state, each under its own key.  So a micro-batch writes the few
numbers that sum up the run so far, and only those of its steps that have to wait.  When
a step stops the run (time past the limit, checked first, or a positive peak first
reached ``patience`` steps earlier) the best row is emitted and the state becomes a mark
that ignores later steps.  No row is too late: there is no watermark, so files may come
in any order.  For the same reason the marks stay, a few bytes per run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from cumulus.functions.columns import supersaturation
from cumulus.session import ship_package

VALUES = ("time", "RH", "T", "p", "vapor_mix_ratio", "water_mix_ratio")
OUTPUT_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("step", IntegerType()),
        *[StructField(c, DoubleType()) for c in VALUES],
        StructField("S_max", DoubleType()),
        StructField("reached_z_max", BooleanType()),
    ]
)
STEP = ("S", "t_max", *VALUES)
STEP_SCHEMA = StructType([StructField(c, DoubleType()) for c in STEP])
# The next step to judge, how many wait, the peak and its first step, the best row and its step.
RUN_SCHEMA = StructType(
    [
        StructField("done", BooleanType()),
        *[StructField(c, IntegerType()) for c in ("next", "waiting", "first", "best_step")],
        StructField("peak", DoubleType()),
        *[StructField(f"best_{c}", DoubleType()) for c in STEP],
    ]
)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _num(v) -> float | None:
    return None if v is None or v != v else float(v)


class PeakWatch(StatefulProcessor):
    """Judges one run's steps in order."""

    def __init__(self, patience: int | None):
        self.patience = patience

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.run = handle.getValueState("run", RUN_SCHEMA)
        self.waiting = handle.getMapState("waiting", StructType([StructField("step", IntegerType())]), STEP_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.run.get() if self.run.exists() else (False, 0, 0, None, None, None, *[None] * len(STEP))
        done, upcoming, waiting, first, best_step, peak = known[:6]
        best = tuple(known[6:])
        if done:
            return
        arrived: dict[int, tuple] = {}
        for table in rows:
            for row in table[["step", *STEP]].itertuples(index=False):
                if row[0] >= upcoming:
                    arrived.setdefault(int(row[0]), tuple(_num(v) for v in row[1:]))
        while True:
            held = self.waiting.getValue((upcoming,)) if waiting else None
            if held is not None:
                self.waiting.removeKey((upcoming,))
                waiting -= 1
            row = arrived.pop(upcoming, None) or held
            if row is None:
                break
            step, s, t_max, time = upcoming, *row[:3]
            upcoming += 1
            if s is not None and (peak is None or s > peak):
                peak, first = s, step
            # Of equal rows the earliest is the best; a missing value is the least.
            if best_step is None or (s is not None and (best[0] is None or s > best[0])):
                best_step, best = step, tuple(row)
            by_time = time is not None and t_max is not None and time > t_max
            if by_time or (self.patience is not None and peak is not None and peak > 0 and step - first >= self.patience):
                self.waiting.clear()
                self.run.update((True, *[None] * (len(RUN_SCHEMA) - 1)))
                yield pd.DataFrame([(key[0], best_step, *best[2:], best[0], by_time)], columns=OUTPUT_SCHEMA.fieldNames())
                return
        for step, row in arrived.items():
            if not (waiting and self.waiting.containsKey((step,))):
                self.waiting.updateValue((step,), row)
                waiting += 1
        self.run.update((False, upcoming, waiting, first, best_step, peak, *best))

    def close(self) -> None:
        pass


def peak_monitor(
    steps: DataFrame,
    limits: DataFrame,
    patience: int | None = 5,
) -> DataFrame:
    """Streaming peak rows: one per run whose stop rule fires, emitted once.

    ``steps`` is a (streaming) step table; ``limits`` a static table of
    (run_id, t_max).  Runs without a limit row are left out.  The query must start
    in a session prepared by :func:`keep_state_by_key`.
    """
    ship_package(steps.sparkSession)
    prepared = steps.join(limits.select("run_id", "t_max"), "run_id").select(
        "run_id", "step", *VALUES, supersaturation().alias("S"), "t_max"
    )
    return prepared.groupBy("run_id").transformWithStateInPandas(PeakWatch(patience), OUTPUT_SCHEMA, "Append", "None")


def keep_state_by_key(spark: SparkSession) -> None:
    """Has streams that start from now on keep their state in RocksDB, which holds several entries per key."""
    spark.conf.set(STATE_STORE, ROCKSDB)
