"""Stream jobs: restarts resume without loss or repeats, and results equal the table forms."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamlens.operators import alerts, running, watermark, windows
from streamlens.plans import stream_jobs
from streamlens.plans.reference import reference_sql
from streamlens.sources import landed
from streamlens.sources.replay import landed_stream, replay
from streamlens.sources.tables import READINGS, SENSOR_MESSAGES, readings, sensor_messages
from streamlens.streaming import jobs, keyed
from streamlens.streaming.batches import read_batches
from streamlens.streaming.merged import MergedTable
from tests.conftest import _close, _key, _norm, assert_same_rows, data_dir, duck


def rows(df):
    return sorted((tuple(_norm(x, 12) for x in r) for r in df.collect()), key=_key)


def close(got, want):
    got, want = rows(got), rows(want)
    return len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))


def first_readings(spark, scale, share):
    """The earliest arrivals of a table, to keep slow tests short."""
    table = readings(spark, data_dir(scale))
    return table.where(F.col("seq") <= table.agg(F.percentile_approx("seq", share)).first()[0])


def stream_in_parts(spark, table, schema, folder, order, parts, run):
    """Run a stream job after each part of a table has landed, each time from its saved progress."""
    landing = str(folder / "landing")
    replay(table, landing, order, parts, lambda: run(landed_stream(spark, landing, schema), str(folder), str(folder / "saved")))


def test_replay_resumes_after_restart(spark, tmp_path):
    table = readings(spark, data_dir("odd"))
    stream_in_parts(spark, table, READINGS, tmp_path, "seq", 3, lambda s, work, saved: jobs.replay_readings(s, work + "/out", saved))
    got = read_batches(spark, str(tmp_path / "out"), READINGS)
    assert got.count() == got.select("seq").distinct().count() == table.select("seq").distinct().count()
    assert len(os.listdir(tmp_path / "out")) == 3


def test_windows_in_parts_equal_table_forms(spark, tmp_path):
    table = readings(spark, data_dir("sf0.001"))
    stream_in_parts(spark, table, READINGS, tmp_path, "seq", 3, jobs.event_time_windows)
    assert close(jobs.read_event_time_windows(spark, str(tmp_path)), watermark.on_time_window_max(table))



def test_alerts_take_one_call_for_many_sensors(spark, tmp_path, monkeypatch):
    # Made-up readings: 40 sensors jump once, with the second half of the readings, and rise for good.
    table = spark.range(80).selectExpr("id AS seq", "'s' || id % 40 AS id", "id AS timestamp", "20D + 15 * (id DIV 40) AS temperature",
                                       "timestamp_seconds(1000000000 + 5 * (id DIV 40)) AS arrived_at")
    calls, follow = spark.sparkContext.accumulator(0), keyed.SensorAlerts.follow

    def counted(self, *given):
        calls.add(1)
        yield from follow(self, *given)

    monkeypatch.setattr(keyed.SensorAlerts, "follow", counted)
    stream_in_parts(spark, table, READINGS, tmp_path, "seq", 2, lambda s, work, saved: keyed.append_to(
        keyed.sensor_alerts(s, groups=2), work + "/alerts", saved, "grouped_alerts"))
    got = spark.read.parquet(str(tmp_path / "alerts")).union(keyed.open_deadlines(spark, str(tmp_path / "saved")))
    assert rows(got.groupBy("kind").agg(F.count("*"), F.min("seq"), F.countDistinct("id"))) == [("jump", 40, 40, 40), ("rising", 40, 0, 40)]
    assert 0 < calls.value <= 8


def test_hourly_statistics_with_a_long_delay_lack_nothing(spark, tmp_path):
    table = readings(spark, data_dir("sf0.001"))
    stream_in_parts(spark, table, READINGS, tmp_path, "seq", 2, lambda s, work, saved: jobs.event_time_windows(
        s, work, saved, 3600, 10 ** 6, jobs.STATISTICS))
    assert close(jobs.read_event_time_windows(spark, str(tmp_path), jobs.STATISTICS), windows.tumbling_stats(table))


def test_repair_makes_stored_statistics_complete_and_can_be_repeated(spark, tmp_path):
    base, stats = data_dir("odd"), str(tmp_path / "stats")
    table = readings(spark, base)
    stream_jobs.hourly_sensor_stats_stream(spark, base).withColumn("day", F.to_date("window_start")).write.partitionBy("day").parquet(stats)
    for _ in range(2):
        assert stream_jobs.repair_hourly_stats(stats, table).count() > 0
        assert close(spark.read.parquet(stats).drop("day"), windows.tumbling_stats(table))


def test_alerts_counts_and_changelog_in_parts_equal_table_forms(spark, tmp_path):
    table = first_readings(spark, "odd", 0.2)

    def run(stream, work, saved):
        keyed.append_to(keyed.sensor_alerts(stream), work + "/alerts", saved + "/alerts", "alerts")
        keyed.append_to(running.changelog(keyed.running_readings(stream)), work + "/changes", saved + "/changes", "changes")

    stream_in_parts(spark, table, READINGS, tmp_path, "seq", 2, run)
    got = spark.read.parquet(str(tmp_path / "alerts")).union(keyed.open_deadlines(spark, str(tmp_path / "saved/alerts")))
    assert rows(got.where("kind = 'jump'").select("seq", "id", "prev_temperature", "temperature")) == rows(alerts.jump_alerts(table))
    assert rows(got.where("kind = 'rising'").select("seq", "id", "alert_at")) == \
        rows(alerts.rising_alerts_processing_time(table).select("arm_seq", "id", "fired_at"))
    changes = spark.read.parquet(str(tmp_path / "changes"))
    assert rows(changes) == rows(running.retract_changelog_counts(table))
    left = changes.groupBy("id").agg(F.sum(F.when(F.col("is_add"), F.col("cnt")).otherwise(-F.col("cnt"))).alias("cnt"))
    assert rows(left) == rows(running.count_per_key(table))


def test_timers_fire_without_new_input(spark, tmp_path):
    table = first_readings(spark, "sf0.001", 0.1)
    stream_in_parts(spark, table, READINGS, tmp_path, "seq", 2, lambda s, work, saved: keyed.append_to(
        keyed.timer_ticks(s), work + "/ticks", saved, "ticks"))
    fired = spark.read.parquet(str(tmp_path / "ticks"))
    assert fired.where("kind = 'timer'").count() > 0
    assert rows(fired.union(keyed.open_timers(spark, str(tmp_path / "saved")))) == rows(alerts.timer_ticks(table))


def test_parity_works_out_the_table_forms_once(spark, monkeypatch):
    # Made up: the streams are stood in for by the table form, and the last replay lacks a reading.
    base, plans = data_dir("odd"), []
    table = readings(spark, base)
    whole = running.keyed_running_count(table).join(alerts.jump_alerts(table), ["seq", "id"], "left") \
        .withColumn("alert", F.col("temperature").isNotNull()).localCheckpoint()
    monkeypatch.setattr(stream_jobs, "running_readings_stream", lambda spark, base, parts: whole.where(F.col("n") > int(parts == lacking)))
    compare = stream_jobs.parity_differences
    monkeypatch.setattr(stream_jobs, "parity_differences", lambda *given: plans.append(compare(*given)) or plans[-1])
    lacking = 0
    assert stream_jobs.replay_batch_parity(spark, base).count() == 3 * whole.count()
    assert len(plans) == 3 and not any("Window" in p._jdf.queryExecution().optimizedPlan().toString() for p in plans)
    lacking = 3
    with pytest.raises(ValueError, match="many batches differs"):
        stream_jobs.replay_batch_parity(spark, base)


@pytest.mark.parametrize("parts", [1, 3])
def test_silences_and_level_changes_do_not_depend_on_batches(spark, parts):
    base = data_dir("odd")
    for job in (stream_jobs.silent_sensor_alerts, stream_jobs.sensor_level_changelog):
        assert_same_rows(job(spark, base, parts=parts), duck(base), reference_sql(job.__name__))


def test_silence_is_told_before_the_sensor_returns(spark, tmp_path):
    # Made-up arrivals, in seconds: "a" is silent from 0 on and returns at 200, "b" reports all the time.
    arrivals = [("a", 0), *[("b", t) for t in range(0, 151, 50)], ("a", 200), ("b", 200), ("b", 260)]
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(arrivals)], "seq bigint, id string, t bigint").select(
        "seq", "id", F.col("t").alias("timestamp"), F.lit(None).cast("double").alias("temperature"), F.timestamp_seconds(F.col("t") + 10 ** 9).alias("arrived_at"))
    told = []

    def run(stream, work, saved):
        keyed.append_to(keyed.silent_sensors(stream), work + "/alerts", saved, "silences")
        found = keyed.silences(spark, work + "/alerts", saved).select("id", *[F.unix_seconds(c) - 10 ** 9 for c in ("last_seen", "silent_at", "back_at")])
        told.append((spark.read.parquet(work + "/alerts").count(), sorted(map(tuple, found.collect()))))

    for part in (table.where("t < 200"), table.where("t >= 200")):
        replay(part.select(*[c.split()[0] for c in READINGS.split(", ")]), str(tmp_path / "landing"), "seq", 1, lambda: run(
            landed_stream(spark, str(tmp_path / "landing"), READINGS), str(tmp_path), str(tmp_path / "saved")))
    assert told[0] == (1, [("a", 0, 60, None)])
    assert told[1][1] == [("a", 0, 60, 200), ("a", 200, 260, None)]


def test_live_table_ignores_records_that_are_read_again(spark, tmp_path):
    table = sensor_messages(spark, data_dir("sf0.001"))
    found = []
    stream_in_parts(spark, table, SENSOR_MESSAGES, tmp_path, "timestamp", 2, lambda *job: found.append(jobs.live_sensor_table(*job)))
    before = rows(found[-1])
    table.write.mode("append").parquet(str(tmp_path / "landing"))
    again = jobs.live_sensor_table(landed_stream(spark, str(tmp_path / "landing"), SENSOR_MESSAGES), str(tmp_path), str(tmp_path / "saved"))
    assert rows(again) == before


def test_updating_count_over_micro_batches(spark, tmp_path):
    table = readings(spark, data_dir("sf0.001"))
    found = []
    stream_in_parts(spark, table, READINGS, tmp_path, "seq", 3, lambda s, work, saved: found.append(jobs.updating_count(s, work + "/counts", saved)))
    assert rows(found[-1]) == rows(running.count_per_key(table))


def test_merged_table_repeats_batches_and_reads_from_snapshots(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "k string, n bigint", ["k"], {"n": "sum(n)"}, snapshot_every=2)
    assert table.current().count() == 0
    for batch in (0, 1, 2, 2, 3, 4, 4, 5):
        table.add(spark.createDataFrame([("a", 10 ** batch), ("a", 0), (f"b{batch}", 1)], "k string, n bigint"), batch)
    assert sorted(os.listdir(tmp_path / "snapshots")) == ["batch_id=2", "batch_id=4"]
    assert rows(table.current()) == [("a", 111111)] + [(f"b{i}", 1) for i in range(6)]
    assert rows(table.before(2)) == [("a", 11), ("b0", 1), ("b1", 1)]


def test_landed_text_as_table_and_stream(spark, tmp_path):
    # Made-up files; the long one is read in several blocks.
    files = {"a/one two+%41.txt": ["", " x\t", "ü\r", ""], "b.csv": [f"line {i} " + "y" * (i % 50) for i in range(4000)], "c/d/e.txt": ["z"]}
    def land(name):
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\n" for line in files[name]).encode())

    folder, out, saved = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "saved")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for some in (["a/one two+%41.txt", "b.csv"], ["c/d/e.txt"], []):
            for name in some:
                land(name)
            landed.land_lines(landed.stream_lines(spark, folder), out, saved)
        want = sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1))
        assert sorted(map(tuple, landed.read_lines(spark, folder).collect())) == want
        assert sorted(map(tuple, read_batches(spark, out, landed.LINES).collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_resumable_topic_ingest_equals_one_run(spark):
    base = data_dir("sf0.001")
    got = stream_jobs.resumable_topic_ingest(spark, base)
    want = stream_jobs.ingest_sensor_topic(spark, base)
    assert rows(got) == rows(want)
    assert got.count() == got.select("partition", "offset").distinct().count()


def test_append_only_export(spark):
    base = data_dir("sf0.001")
    got = stream_jobs.append_only_stream_export(spark, base)
    want = readings(spark, base).where(F.col("id") == "sensor_1").select("seq", "id", "temperature").distinct()
    assert rows(got) == rows(want)


def test_offsets_count_per_topic(spark, tmp_path):
    # Made-up records: the first run sees only the other topic, whose offsets are the same numbers.
    def land(topic, n):
        spark.range(n).selectExpr(
            "cast(null as binary) key", "cast(concat('s', id, ',', id, ',1.5') as binary) value", f"'{topic}' topic",
            "0 partition", "id offset", "timestamp'2026-03-02' timestamp", "0 timestampType",
        ).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))

    out, bad, ckpt = (str(tmp_path / p) for p in ("out", "bad", "ckpt"))
    for topic, n in (("sensor_debug", 5), ("sensor", 8)):
        land(topic, n)
        jobs.ingest_topic(landed_stream(spark, str(tmp_path / "log"), SENSOR_MESSAGES), out, bad, ckpt)
    assert sorted(r.offset for r in read_batches(spark, out, stream_jobs.TOPIC_READINGS).collect()) == list(range(8))


def test_only_a_missing_folder_counts_as_empty(spark, tmp_path):
    assert read_batches(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part.parquet").write_text("not a table")  # deliberately corrupted
    with pytest.raises(Exception):
        read_batches(spark, str(tmp_path / "bad"), "a int").count()


class Saved:
    """A sensor's state and timers, kept in memory."""

    value = None

    def getValueState(self, *_):
        return self

    def get(self):
        return self.value

    def exists(self):
        return self.value is not None

    def update(self, value):
        self.value = value

    def registerTimer(self, _):
        pass

    deleteTimer = registerTimer


QUIET = {
    "silent_sensors": lambda: keyed.SilentSensors(60_000_000),
    "sensor_alerts": lambda: keyed.SensorAlerts(10.0, 10_000_000),
}


@pytest.mark.parametrize("name", QUIET)
def test_sensors_without_alerts_cost_no_table(name):
    processor = QUIET[name]()
    processor.init(Saved())
    rows = pd.DataFrame({"seq": [2, 1, 2], "temperature": [20.0, 21.0, 20.0], "clock": [2_000_000, 1_000_000, 2_000_000]})
    assert list(processor.handleInputRows(("sensor_1",), iter([rows]), None)) == []
    assert list(processor.handleInputRows(("sensor_1",), iter([rows.assign(seq=3)]), None)) == []
