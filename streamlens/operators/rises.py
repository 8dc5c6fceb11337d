"""Runs of values that do not fall, and the deadlines that lasting rises raise in them.

A fall starts a new run.  In a run the first rise sets a deadline, and so does the first
rise after each deadline.  Which rises those are depends on the ones before, but only
until a rise comes later than the deadline that the previous rise could have set at the
latest: that one sets a deadline in any case.  Such rises cut a run into stretches that
do not depend on each other.  Stretches are dealt over the tasks, which read them in
order and remember no more than the current deadline, so neither a hot key nor a long
run has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators import ordered
from streamlens.operators.readings import has_temperature
from streamlens.session import ship_package

# Java's Double.MIN_VALUE, the smallest positive double: the value assumed before a
# key's first one, so a positive first reading counts as a rise.
SMALLEST_POSITIVE_DOUBLE = 4.9e-324

FIRED = "id string, run bigint, seq bigint, clock bigint"


def with_runs(readings: DataFrame, clock: str, order: list[str], block_on: str, initial_last: float = SMALLEST_POSITIVE_DOUBLE,
              blocks: int | None = None) -> tuple[DataFrame, ordered.Ordering]:
    """Usable readings, once each, with ``_rise``, ``_fall`` and the number ``_run`` of their run within the key."""
    src = readings.where(has_temperature()).select("seq", "id", "temperature", clock, *[
        c for c in order if c not in ("seq", clock)])
    df, o = ordered.prepare(src, ["id"], order, block_on=block_on, blocks=blocks)
    df = ordered.with_previous(df, o, {"_prev": "temperature"})
    prev = F.coalesce(F.col("_prev"), F.lit(initial_last))
    # A key's first reading is no fall, whatever its value.
    fall = F.col("_prev").isNotNull() & (F.col("temperature") < prev)
    df = df.withColumn("_rise", F.col("temperature") > prev).withColumn("_fall", fall)
    return ordered.with_running(df, o, "_run", F.col("_fall").cast("long"), "sum"), o


def fired_deadlines(runs: DataFrame, o: ordered.Ordering, clock: str, interval: int) -> DataFrame:
    """The rises whose deadline passed before the next fall, with their ``run`` and ``clock``."""
    ship_package(runs.sparkSession)
    rise = F.when(F.col("_rise"), F.struct(F.col("_run").alias("run"), F.col(clock).alias("at")))
    df = ordered.with_running(runs, o, "_last", rise, "max", inclusive=False)
    alone = F.col("_last").isNull() | (F.col("_last.run") < F.col("_run")) | (F.col(clock) - F.col("_last.at") > interval)
    df = ordered.with_running(df, o, "_stretch", (F.col("_rise") & alone).cast("long"), "sum")

    # A fall belongs to the stretch before it, which it ends.
    steps = df.where("(_rise or _fall) and _stretch > 0").select(
        "id", "_stretch", *o.order, F.col("_run").alias("run"), F.col("seq").alias("_seq"), F.col(clock).alias("_at"), "_rise")
    steps = o.deal(steps, "id", "_stretch").sortWithinPartitions("id", "_stretch", *o.order)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, armed, found = None, None, []
        for batch in batches:
            for key, number, run, seq, at, rises in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, number) != stretch:
                    if armed:
                        found.append(armed)
                    stretch, armed, over = (key, number), None, False
                if armed and at > armed[3] + interval:
                    found.append(armed)
                    armed = None
                if not rises:
                    armed, over = None, True
                elif not armed and not over:
                    armed = (key, run, seq, at)
            yield rows(found)
            found = []
        yield rows([armed] if armed else [])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "run", "seq", "clock"])

    return steps.select("id", "_stretch", "run", "_seq", "_at", "_rise").mapInArrow(follow, FIRED)


def heating_runs(readings: DataFrame, interval_seconds: int = 10, blocks: int | None = None) -> DataFrame:
    """Runs with a rise, in arrival order: length, first and last temperature, and lasting-rise warnings."""
    src = readings.withColumn("_clock", F.unix_micros("arrived_at"))
    df, o = with_runs(src, "_clock", ["_clock", "seq"], "_clock", blocks=blocks)
    warnings = fired_deadlines(df, o, "_clock", interval_seconds * 1_000_000).groupBy("id", "run").agg(F.count("*").alias("warnings"))
    reading = F.struct("_clock", "seq", "temperature")
    runs = df.groupBy("id", F.col("_run").alias("run")).agg(
        F.min(reading).alias("first"), F.max(reading).alias("last"), F.count("*").alias("readings"), F.max("_rise").alias("rises"))
    return runs.where("rises").join(warnings, ["id", "run"], "left").select(
        F.col("first.seq").alias("first_seq"), "id", F.timestamp_micros("first._clock").alias("start_at"),
        F.timestamp_micros("last._clock").alias("end_at"), "readings", F.col("first.temperature").alias("start_temperature"),
        F.col("last.temperature").alias("end_temperature"), F.coalesce("warnings", F.lit(0)).alias("warnings"))
