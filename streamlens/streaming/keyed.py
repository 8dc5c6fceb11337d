"""Stream jobs that remember something about every sensor: running counts, alerts and timers.

Each keeps a small state per sensor in Spark's state store, so a job continues where it
stopped, and how the input is split into micro-batches changes nothing.  Readings must
arrive in ``seq`` order; one whose ``seq`` was already seen is a replayed copy and is
left out.  A task holds the readings that one sensor, or a group of them, has in one
micro-batch, which the source's batch limits keep small (``maxFilesPerTrigger``, ``maxBytesPerTrigger``).

Most sensors send few readings in a batch, so what one call costs besides its readings
decides how long a job takes: steps work on arrays and build a table only for output.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamlens.operators.alerts import SMALLEST_POSITIVE_DOUBLE
from streamlens.operators.readings import has_temperature
from streamlens.session import prepare_session, ship_package
from streamlens.streaming.batches import run_to_end

COUNTED = "seq bigint, id string, n bigint, temperature double, prev_temperature double, alert boolean"
ALERTS = "kind string, seq bigint, id string, alert_at timestamp, prev_temperature double, temperature double"
SILENCES = "last_seq bigint, id string, last_seen timestamp, silent_at timestamp, back_at timestamp"
MOVES = "seq bigint, old_level string, level string"
TICKS = "kind string, seq bigint, id string, at timestamp, value int"


class InOrder(StatefulProcessor):
    """Hands a key's new readings on in ``seq`` order, with the key's state, and keeps the state returned."""

    STATE = "seq bigint"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", self.STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = self.state.get()
        frames = list(rows)
        new = frames[0] if len(frames) == 1 else pd.concat(frames)
        seq, first = np.unique(new["seq"].to_numpy(), return_index=True)
        if before is not None:
            first = first[seq > before[0]]
        if len(first):
            out, after = self.step(key[0], new.take(first).reset_index(drop=True), before)
            self.state.update((int(seq[-1]), *after))
            if out is not None and len(out):
                yield out

    def step(self, key: str, rows: pd.DataFrame, before: tuple | None) -> tuple[pd.DataFrame | None, tuple]:
        raise NotImplementedError

    def close(self) -> None:
        pass


class RunningReadings(InOrder):
    """Numbers a sensor's readings and compares each temperature with the one before."""

    STATE = "seq bigint, n bigint, temperature double"

    def __init__(self, threshold: float):
        self.threshold = threshold

    def step(self, key, rows, before):
        _, n, last = before or (None, 0, None)
        values = np.append(np.nan if last is None else last, rows["temperature"].to_numpy(float))
        latest = values[np.maximum.accumulate(np.where(np.isnan(values), 0, np.arange(len(values))))]
        out = pd.DataFrame({"seq": rows["seq"], "id": key, "n": np.arange(n + 1, n + 1 + len(rows)), "temperature": values[1:],
                            "prev_temperature": latest[:-1], "alert": np.abs(values[1:] - latest[:-1]) > self.threshold,
                            "nan": rows["nan"]})
        return out, (n + len(rows), None if np.isnan(latest[-1]) else float(latest[-1]))


def running_readings(stream: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Each reading's number within its sensor, the temperature before it, and whether it jumped.

    The previous temperature is the latest that is neither null nor NaN.
    """
    ship_package(prepare_session(stream.sparkSession))  # state processors need the RocksDB store
    nan = F.coalesce(F.isnan("temperature"), F.lit(False)).alias("nan")
    found = stream.select("seq", "id", "temperature", nan).groupBy("id").transformWithStateInPandas(
        RunningReadings(threshold), COUNTED + ", nan boolean", "Append", "None")
    # pandas knows no difference between a missing number and NaN.
    number, missing = F.lit(float("nan")), F.lit(None).cast("double")
    return found.withColumns({"temperature": F.when(F.col("nan"), number).otherwise(F.nanvl("temperature", missing)),
                              "prev_temperature": F.nanvl("prev_temperature", missing)}).drop("nan")


class SensorAlerts(InOrder):
    """Raises an alert for a jump at once, and for a lasting rise when its deadline passes.

    A deadline passes with the sensor's next reading or, by a timeout, once other sensors'
    readings show that it is over.

    Sensors are followed in groups: one call costs as much as hundreds of readings, and most
    sensors have fewer in a micro-batch.
    """

    STATE = "seq bigint, temperature double, armed_seq bigint, deadline bigint"
    GROUP_STATE = "sensors array<struct<id: string, seq: bigint, temperature: double, armed_seq: bigint, deadline: bigint>>"
    #: Readings of one sensor that are turned into Python numbers at a time.
    PIECE = 100_000

    def __init__(self, threshold: float, interval: int):
        self.threshold, self.interval = threshold, interval

    def step(self, key, rows, before):
        found, after = self.alerts(key, rows, before)
        return self.rows(found) if found else None, after

    def alerts(self, key: str, rows: Mapping[str, np.ndarray], before: tuple | None) -> tuple[list[tuple], tuple]:
        """Alerts of a sensor's next readings, and its state after them without ``seq``."""
        _, last, armed, deadline = before or (None, None, None, None)
        found = []
        for seq, value, clock in zip(rows["seq"].tolist(), rows["temperature"].tolist(), rows["clock"].tolist()):
            if last is not None and abs(value - last) > self.threshold:
                found.append(("jump", seq, key, clock, last, value))
            if deadline is not None and deadline < clock:
                found.append(("rising", armed, key, deadline, None, None))
                deadline = None
            floor = SMALLEST_POSITIVE_DOUBLE if last is None else last
            if deadline is None and value > floor:
                armed, deadline = seq, clock + self.interval
            elif deadline is not None and value < floor:
                deadline = None
            last = value
        return found, (last, None if deadline is None else armed, deadline)

    def follow(self, _, frames: Iterator[pd.DataFrame], group: GroupState) -> Iterator[pd.DataFrame]:
        """Alerts of a group of sensors in one micro-batch, for ``applyInPandasWithState``."""
        sensors = {key: tuple(state) for key, *state in group.get[0]} if group.exists else {}
        alerts = []
        if not group.hasTimedOut:
            for key, rows in by_sensor(frames):
                before = sensors.get(key)
                start = 0 if before is None else np.searchsorted(rows["seq"], before[0], "right")
                for at in range(start, len(rows["seq"]), self.PIECE):
                    piece = {name: values[at:at + self.PIECE] for name, values in rows.items()}
                    found, after = self.alerts(key, piece, sensors.get(key))
                    sensors[key] = (int(piece["seq"][-1]), *after)
                    alerts += found
                    if len(alerts) >= self.PIECE:
                        yield self.rows(alerts)
                        alerts = []
        now, waiting = group.getCurrentWatermarkMs(), []
        for key, (seq, last, armed, deadline) in sensors.items():
            if deadline is not None and due(deadline) < now:
                alerts.append(("rising", armed, key, deadline, None, None))
                sensors[key] = (seq, last, None, None)
            elif deadline is not None:
                waiting.append(due(deadline))
        group.update(([(key, *state) for key, state in sensors.items()],))
        if waiting:  # every call clears the timeout
            group.setTimeoutTimestamp(max(min(waiting), 1))
        if alerts:
            yield self.rows(alerts)

    @staticmethod
    def rows(found: list[tuple]) -> pd.DataFrame:
        kind, seq, key, at, last, value = zip(*found)
        return pd.DataFrame({"kind": kind, "seq": seq, "id": key, "alert_at": times(np.array(at)),
                             "prev_temperature": np.array(last, float), "temperature": np.array(value, float)})


def by_sensor(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, dict[str, np.ndarray]]]:
    """The columns of each sensor's readings, in ``seq`` order and without copies."""
    rows = pd.concat([frame[["id", "seq", "temperature", "clock"]] for frame in frames])
    number, ids = pd.factorize(rows["id"])
    order = np.lexsort((rows["seq"], number))
    number, columns = number[order], {name: rows[name].to_numpy()[order] for name in ("seq", "temperature", "clock")}
    new = np.append(True, (np.diff(number) != 0) | (np.diff(columns["seq"]) != 0))
    number, columns = number[new], {name: values[new] for name, values in columns.items()}
    edges = np.searchsorted(number, np.arange(len(ids) + 1))
    for key, start, end in zip(ids, edges, edges[1:]):
        yield key, {name: values[start:end] for name, values in columns.items()}


def times(micros: np.ndarray) -> pd.DatetimeIndex:
    """Microseconds since 1970 as UTC timestamps."""
    return pd.DatetimeIndex(micros.astype("datetime64[us]"), tz="UTC")


def due(micros: int) -> int:
    """First whole millisecond after a time in microseconds; timers know milliseconds only."""
    return micros // 1000 + 1


def sensor_alerts(stream: DataFrame, threshold: float = 10.0, interval_seconds: int = 10, delay: str = "1 second",
                  groups: int = 1000) -> DataFrame:
    """Temperature jumps and lasting rises of all sensors, on the arrival clock.

    ``delay`` is how long a deadline waits for readings that arrived at the same moment.
    Sensors are followed in so many ``groups``, a number that a job keeps when it goes on.
    """
    ship_package(prepare_session(stream.sparkSession))
    readings = stream.withWatermark("arrived_at", delay).where(has_temperature())
    group = F.pmod(F.hash("id"), F.lit(groups)).alias("group")
    return readings.select(group, "seq", "id", "temperature", "arrived_at", F.unix_micros("arrived_at").alias("clock")) \
                   .groupBy("group").applyInPandasWithState(
                       SensorAlerts(threshold, interval_seconds * 1_000_000).follow, ALERTS, SensorAlerts.GROUP_STATE,
                       "Append", GroupStateTimeout.EventTimeTimeout)


class SilentSensors(InOrder):
    """Raises an alert when a sensor's limit has passed without a reading, and again with the time of its return."""

    STATE = "seq bigint, clock bigint"

    def __init__(self, limit: int):
        self.limit = limit

    def step(self, key, rows, before):
        seq, clock = rows["seq"].to_numpy(), rows["clock"].to_numpy()
        if before is not None:
            seq, clock = np.append(before[0], seq), np.append(before[1], clock)
            self.handle.deleteTimer(due(before[1] + self.limit))
        latest = int(clock[-1])
        self.handle.registerTimer(due(latest + self.limit))
        at = np.flatnonzero(np.diff(clock) > self.limit)
        return self.rows(key, seq[at], clock[at], clock[at + 1]) if len(at) else None, (latest,)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        seq, clock = self.state.get()
        if due(clock + self.limit) <= expiredTimerInfo.getExpiryTimeInMs():
            yield self.rows(key[0], np.array([seq]), np.array([clock]), None)

    def rows(self, key: str, seq: np.ndarray, seen: np.ndarray, back: np.ndarray | None) -> pd.DataFrame:
        return pd.DataFrame({"last_seq": seq, "id": key, "last_seen": times(seen), "silent_at": times(seen + self.limit),
                             "back_at": times(np.full(len(seq), "NaT") if back is None else back)})


def silent_sensors(stream: DataFrame, limit_seconds: int = 60, delay: str = "1 second") -> DataFrame:
    """Alerts for sensors that have sent nothing for ``limit_seconds``, on the arrival clock.

    An alert comes without ``back_at`` once other sensors' readings show that the limit has
    passed, and once more with it when the sensor reports again; ``silences`` joins the two.
    """
    ship_package(prepare_session(stream.sparkSession))  # state processors need the RocksDB store
    return stream.withWatermark("arrived_at", delay).select("seq", "id", "arrived_at", F.unix_micros("arrived_at").alias("clock")) \
                 .groupBy("id").transformWithStateInPandas(
                     SilentSensors(limit_seconds * 1_000_000), SILENCES, "Append", "EventTime")


class LevelMoves(InOrder):
    """Finds the readings that give a sensor its first or another level."""

    STATE = "seq bigint, level string"

    def __init__(self, threshold: float):
        self.threshold = threshold

    def step(self, key, rows, before):
        level = (rows["temperature"] > self.threshold).map({True: "high", False: "low"}).astype(object)
        old = level.shift()
        old.iloc[0] = before and before[1]
        moves = pd.DataFrame({"seq": rows["seq"], "old_level": old, "level": level})
        return moves[level != old], (level.iloc[-1],)


def level_moves(stream: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Each reading that gives its sensor another level than before: high above ``threshold``, otherwise low."""
    ship_package(prepare_session(stream.sparkSession))  # state processors need the RocksDB store
    return stream.where(has_temperature()).select("seq", "id", "temperature").groupBy("id").transformWithStateInPandas(
        LevelMoves(threshold), MOVES, "Append", "None")


class TimerTicks(InOrder):
    """Emits 1 for each reading, and 10 when a timer set some time after its arrival fires."""

    def __init__(self, delay: int):
        self.delay = delay

    def step(self, key, rows, before):
        for at in (rows["clock"] + self.delay).unique().tolist():
            self.handle.registerTimer(at)
        return ticks("element", rows["seq"], key, rows["arrived_at"], 1), ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        at = pd.Series([pd.Timestamp(expiredTimerInfo.getExpiryTimeInMs(), unit="ms", tz="UTC")])
        yield ticks("timer", None, key[0], at, 10)


def ticks(kind: str, seq: pd.Series | None, key: str, at: pd.Series, value: int) -> pd.DataFrame:
    seq = pd.Series([None] * len(at), dtype="Int64") if seq is None else seq
    return pd.DataFrame({"kind": kind, "seq": seq, "id": key, "at": at, "value": value})


def timer_ticks(stream: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """One row for each reading, and one for each timer of a sensor that has fired."""
    ship_package(prepare_session(stream.sparkSession))  # state processors need the RocksDB store
    readings = stream.withWatermark("arrived_at", "1 second")
    return readings.select("seq", "id", "arrived_at", F.unix_millis("arrived_at").alias("clock")).groupBy("id") \
                   .transformWithStateInPandas(TimerTicks(delay_seconds * 1000), TICKS, "Append", "EventTime")


def append_to(stream: DataFrame, out: str, checkpoint: str, name: str) -> None:
    """Add the stream's rows to the Parquet table at ``out``, each once, until the input there is taken in."""
    run_to_end(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
               .queryName(name).trigger(availableNow=True).start())


def open_deadlines(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Alerts of rises whose deadline has not passed yet, from a stopped ``sensor_alerts`` job's saved state.

    At the end of the input they are due; if the job goes on, it raises or drops them itself.
    """
    state = spark.read.format("statestore").load(checkpoint).select(F.inline("value.groupState.sensors"))
    return state.where("deadline is not null").select(
        F.lit("rising").alias("kind"), F.col("armed_seq").alias("seq"), "id", F.timestamp_micros("deadline").alias("alert_at"),
        F.lit(None).cast("double").alias("prev_temperature"), F.lit(None).cast("double").alias("temperature"))


def silences(spark: SparkSession, alerts: str, checkpoint: str, limit_seconds: int = 60) -> DataFrame:
    """One row per silence, from the alerts and saved state of a stopped ``silent_sensors`` job.

    The clock ends at the latest arrival of any sensor.  Alerts due by then whose timers
    still waited for readings of the same moment are added.
    """
    state = spark.read.format("statestore").option("stateVarName", "state").load(checkpoint) \
                 .select(F.col("value.seq").alias("last_seq"), F.col("key.id").alias("id"), F.col("value.clock").alias("clock"))
    due_at = F.col("clock") + limit_seconds * 1_000_000
    waiting = state.join(F.broadcast(state.agg(F.max("clock").alias("now"))), due_at <= F.col("now")).select(
        "last_seq", "id", F.timestamp_micros("clock").alias("last_seen"), F.timestamp_micros(due_at).alias("silent_at"),
        F.lit(None).cast("timestamp").alias("back_at"))
    return spark.read.schema(SILENCES).parquet(alerts).union(waiting) \
                .groupBy("last_seq", "id", "last_seen", "silent_at").agg(F.max("back_at").alias("back_at"))


def open_timers(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Timers of a stopped ``timer_ticks`` job that have not fired yet, as the rows they will give."""
    timers = spark.read.format("statestore").option("readRegisteredTimers", "true").load(checkpoint)
    return timers.select(F.lit("timer").alias("kind"), F.lit(None).cast("bigint").alias("seq"), F.col("key.id").alias("id"),
                         F.timestamp_millis("expiration_timestamp_ms").alias("at"), F.lit(10).alias("value"))
