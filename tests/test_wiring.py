"""Placement, per-task resources, caller-supplied SQL, arrival windows, topic relays and split outputs."""

import pytest
from pyspark.sql import functions as F

from streamlens.operators import partitioning, readings as rd, windows
from streamlens.plans import ingest_jobs, model_jobs, sensor_jobs
from streamlens.sources.replay import landed_stream
from streamlens.sources.tables import READINGS, SENSOR_MESSAGES
from streamlens.streaming import jobs
from streamlens.streaming.batches import read_batches


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up readings: ten sensors, one a second each, arriving half a second late."""
    return spark.range(200).selectExpr("id seq", "concat('sensor_', id % 10) id", "id div 10 timestamp", "double(id % 37) temperature",
                                       "timestamp_millis((id div 10) * 1000 + 500) arrived_at")


def test_a_key_is_in_one_partition(rows):
    placed = partitioning.colocate_by_key(rows, 6)
    assert placed.groupBy("id").agg(F.count_distinct("partition").alias("n")).where("n > 1").count() == 0
    assert placed.select("partition").distinct().count() > 1 and placed.count() == 200


def test_resources_open_and_close_once_per_task(rows, tmp_path):
    folder = str(tmp_path)

    def opened(task):
        open(f"{folder}/open-{task}", "x").close()
        return task

    def closed(task):
        open(f"{folder}/closed-{task}", "x").close()

    tagged = partitioning.tag_task_index(rows.repartition(3), opened, closed).collect()
    assert len(tagged) == 200 and {r.task for r in tagged} == {0, 1, 2}
    assert sorted(p.name for p in tmp_path.iterdir()) == [f"{what}-{i}" for what in ("closed", "open") for i in range(3)]


def test_sql_over_a_table_and_a_stream(spark, rows, tmp_path):
    sql = "SELECT seq, temperature FROM readings WHERE id = 'sensor_3'"
    want = sorted(model_jobs.run_sql(rows, sql).collect())
    assert len(want) == 20
    rows.write.parquet(str(tmp_path / "in"))
    stream = model_jobs.run_sql(landed_stream(spark, str(tmp_path / "in"), READINGS), sql)
    assert stream.isStreaming
    stream.writeStream.format("parquet").option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "saved")) \
          .trigger(availableNow=True).start().awaitTermination()
    assert sorted(spark.read.parquet(str(tmp_path / "out")).collect()) == want


def test_arrival_windows_follow_the_arrival_clock(rows):
    got = windows.processing_time_tumbling_min(rows).where("id = 'sensor_0'").orderBy("window_start").collect()
    values = [(t, float(10 * t % 37)) for t in range(20)]
    assert [r.min_temperature for r in got] == [min(v for t, v in values if t < 15), min(v for t, v in values if t >= 15)]


def test_relays_publish_text_and_csv(spark, tmp_path):
    # Made-up records, one of them broken and one of another topic.
    payloads = [("sensor", "sensor_1,5,35.80"), ("sensor", "sensor_2,6,1e1"), ("sensor", "broken"), ("debug", "sensor_1,7,1")]
    data = [(None, v.encode(), t, 0, i, None, 0) for i, (t, v) in enumerate(payloads)]
    spark.createDataFrame(data, SENSOR_MESSAGES).write.parquet(str(tmp_path / "log"))
    want = {jobs.relay_rendered: [(0, "SensorReading(sensor_1, 5, 35.8)"), (1, "SensorReading(sensor_2, 6, 10.0)")],
            jobs.relay_csv_filter: [(0, "sensor_1,35.8")]}
    for relay, values in want.items():
        out = str(tmp_path / relay.__name__)
        relay(landed_stream(spark, str(tmp_path / "log"), SENSOR_MESSAGES), out, out + "-saved")
        got = read_batches(spark, out, "offset bigint, topic string, value string").collect()
        assert sorted((r.offset, r.value) for r in got) == values and {r.topic for r in got} == {"sinktest"}


def test_outputs_go_to_separate_locations(spark, rows, tmp_path):
    sensor_jobs.split_high_low(rd.once(rows), str(tmp_path / "main"), str(tmp_path / "side"))
    main, side = (spark.read.parquet(str(tmp_path / name)) for name in ("main", "side"))
    assert {r.output for r in main.collect()} == {"high"} and {r.output for r in side.collect()} == {"low"}
    assert main.count() == rows.where("temperature > 30").count() and main.count() + side.count() == 200
    lines = spark.createDataFrame([("f", 1, "a,1,2.5"), ("f", 2, "id,timestamp,temperature")], "file_name string, line_no bigint, value string")
    ingest_jobs.ingest_lines(lines, str(tmp_path / "readings"), str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "readings")).select("line_no", "id", "temperature").collect() == [(1, "a", 2.5)]
    assert [r.line_no for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [2]
