"""Small hand-checked inputs: seven sensor readings and edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from streamlens.functions.registered import java_string_hash, register_functions
from streamlens.functions.text import java_split, utf16_length
from streamlens.operators import alerts, readings as rd, running, watermark, windows, words
from streamlens.operators.ingest import parse_lines
from streamlens.sources.tables import READINGS

# The seven sensor lines used throughout: (seq, id, timestamp, temperature).
SEVEN = [
    (1, "sensor_1", 1547718199, 35.8), (2, "sensor_6", 1547718201, 15.4),
    (3, "sensor_7", 1547718202, 6.7), (4, "sensor_10", 1547718205, 38.1),
    (5, "sensor_1", 1547718206, 36.9), (6, "sensor_1", 1547718207, 33.8),
    (7, "sensor_1", 1547718211, 37.2),
]
T0 = 1547718000


def frame(spark, rows, copies=True):
    """Readings with arrival times one second apart; each row also appears twice."""
    data = [(s, i, t, v, None) for s, i, t, v in rows]
    df = spark.createDataFrame(data, READINGS).withColumn(
        "arrived_at", F.timestamp_seconds(F.lit(T0) + F.col("seq")))
    return df.unionByName(df) if copies else df


@pytest.fixture(scope="module")
def seven(spark):
    return frame(spark, SEVEN)


def one_key(spark, pairs):
    """Readings of one key from (value, second) pairs, in the given order."""
    return frame(spark, [(i + 1, "k", int(t), float(v)) for i, (v, t) in enumerate(pairs)], copies=False)


def test_rolling_max_and_reduce(seven):
    got = sorted(running.rolling_max_reading(seven).where("id = 'sensor_1'").collect())
    assert [(r.max_timestamp - T0, r.max_temperature) for r in got] == [
        (199, 35.8), (206, 36.9), (206, 36.9), (211, 37.2)]
    got = sorted(running.rolling_max_latest_time(seven).where("id = 'sensor_1'").collect())
    assert [(r.timestamp - T0, r.max_temperature) for r in got] == [
        (199, 35.8), (206, 36.9), (207, 36.9), (211, 37.2)]


def test_counts_and_changelog(seven):
    counts = {r.id: r.cnt for r in running.count_per_key(seven).collect()}
    assert counts == {"sensor_1": 4, "sensor_6": 1, "sensor_7": 1, "sensor_10": 1}
    n = [r.n for r in sorted(running.keyed_running_count(seven).collect())]
    assert n == [1, 1, 1, 1, 2, 3, 4]
    log = running.retract_changelog_counts(seven).collect()
    assert len(log) == 10 and sum(r.is_add for r in log) == 7


def test_routing(seven):
    tags = {r.seq: r.tag for r in rd.route(rd.once(seven)).collect()}
    assert [s for s, t in sorted(tags.items()) if t == "high"] == [1, 4, 5, 6, 7]
    lines = {r.seq: r.line for r in rd.labelled_lines(rd.once(seven)).collect()}
    assert lines[1] == "high> SensorReading(sensor_1, 1547718199, 35.8)"
    assert lines[2] == "low> SensorReading(sensor_6, 1547718201, 15.4)"


def test_windows(seven):
    w4 = {(r.id, r.window_start.timestamp() - T0): (r.last_timestamp - T0, r.max_temperature)
          for r in windows.tumbling_max(seven, 15).collect()}
    assert w4[("sensor_1", 195)] == (207, 36.9) and w4[("sensor_1", 210)] == (211, 37.2) and len(w4) == 5
    w5 = {(r.id, r.window_end.timestamp() - T0): (r.cnt, r.avg_temp)
          for r in windows.tumbling_count_avg(seven, 10).collect()}
    assert w5[("sensor_1", 200)] == (1, 35.8) and w5[("sensor_1", 220)] == (1, 37.2)
    assert w5[("sensor_1", 210)][0] == 2 and math.isclose(w5[("sensor_1", 210)][1], 35.35)
    assert len(w5) == 6
    s = windows.event_time_sessions(seven, 60).where("id = 'sensor_1'").collect()
    assert [(r.session_start.timestamp() - T0, r.session_end.timestamp() - T0, r.min_temperature)
            for r in s] == [(199, 271, 33.8)]
    w8 = sorted(windows.count_window_min(seven).collect())
    assert [(r.id, r.min_temperature) for r in w8] == [("sensor_1", 35.8), ("sensor_1", 33.8)]


def test_over_rows(seven):
    got = sorted(windows.over_rows_count_avg(seven).where("id = 'sensor_1'").collect())
    assert [r.cnt for r in got] == [1, 2, 3, 3]
    for r, want in zip(got, [35.8, 36.35, 35.5, 35.966666666666667]):
        assert math.isclose(r.avg_temp, want)


def test_jump_alerts(spark, seven):
    assert alerts.jump_alerts(seven, 10.0).count() == 0
    got = sorted((r.prev_temperature, r.temperature) for r in alerts.jump_alerts(seven, 3.0).collect())
    assert got == [(33.8, 37.2), (36.9, 33.8)]
    edge = one_key(spark, [(50, 0), (60, 1), (70.5, 2), (60, 3)])
    got = sorted((r.prev_temperature, r.temperature) for r in alerts.jump_alerts(edge, 10.0).collect())
    assert got == [(60.0, 70.5), (70.5, 60.0)]


def test_rising_alerts_event_time(spark, seven):
    got = {r.id: r.fired_at.timestamp() - T0 for r in alerts.rising_alerts_event_time(seven, 10).collect()}
    assert got == {"sensor_6": 211, "sensor_7": 212, "sensor_10": 215, "sensor_1": 221}


@pytest.mark.parametrize("pairs,fired", [
    ([(5, 0)], [10]),
    ([(-5, 0)], []),
    ([(5, 0), (5, 4), (6, 8)], [10]),
    ([(5, 0), (4, 10)], []),
    ([(5, 0), (6, 11), (4, 22)], [10, 21]),
])
def test_rising_alert_rules(spark, pairs, fired):
    got = sorted(r.fired_at.timestamp() for r in alerts.rising_alerts_event_time(one_key(spark, pairs)).collect())
    assert got == fired


def test_edge_windows(spark):
    w4 = windows.tumbling_max(one_key(spark, [(1, 14), (2, 3)]), 15).collect()
    assert [(r.last_timestamp, r.max_temperature) for r in w4] == [(3, 2.0)]
    s = windows.event_time_sessions(one_key(spark, [(1, 0), (1, 60), (1, 121)]), 60).collect()
    assert sorted((r.session_start.timestamp(), r.session_end.timestamp()) for r in s) == [(0, 120), (121, 181)]
    w8 = sorted(windows.count_window_min(one_key(spark, [(v, v) for v in range(1, 14)])).collect())
    assert [r.min_temperature for r in w8] == [1, 1, 1, 1, 1, 3]


def test_late_readings_table_form(spark):
    df = one_key(spark, [(1, t) for t in (100, 110, 101, 102, 106, 200)])
    assert sorted(r.seq for r in watermark.late_readings(df, 15, 1).collect()) == [3, 4]


def test_text_helpers(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",)], "value string")
    got = [r.w for r in df.select(java_split("value", " ").alias("w")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], []]
    df = spark.createDataFrame([("a😀",), ("",), ("a\r",)], "value string")
    assert [r.n for r in df.select(utf16_length("value").alias("n")).collect()] == [3, 0, 2]


def test_java_hash(spark):
    register_functions(spark)
    df = spark.createDataFrame([("sensor_1",), ("sensor_6",), ("sensor_7",), ("sensor_10",), ("",), ("温😀",)], "id string")
    got = [r.h for r in df.select(java_string_hash("id", 23).alias("h")).collect()]
    assert got == [-1036124876, -1036124761, -1036124738, -2055098980, 0, 664103380]
    sql = spark.sql("SELECT java_string_hash('sensor_1', 23) AS h").first().h
    assert sql == -1036124876


def test_split_pieces(spark, seven):
    register_functions(spark)
    rd.once(seven).createOrReplaceTempView("seven")
    rows = spark.sql("SELECT p.* FROM seven, LATERAL split_pieces(id, '_') p").collect()
    assert len(rows) == 14 and sum(r.length for r in rows) == 50
    edge = spark.sql("SELECT s, p.pos, p.word FROM VALUES ('a__b_'), (''), ('___') t(s), "
                     "LATERAL split_pieces(s, '_') p").collect()
    assert sorted((r.s, r.pos, r.word) for r in edge) == [("", 0, ""), ("a__b_", 0, "a"), ("a__b_", 1, ""),
                                                          ("a__b_", 2, "b")]


def test_user_average(spark, seven):
    from streamlens.functions.aggregates import average_by_key
    for use_sql in (True, False):
        got = {r.id: r.avg_temp for r in average_by_key(spark, rd.once(seven), use_sql=use_sql).collect()}
        assert math.isclose(got["sensor_1"], 35.925) and got["sensor_6"] == 15.4


def test_only_large_keys_are_averaged_in_slices(spark):
    from streamlens.functions.aggregates import with_slices
    df = spark.range(1100).selectExpr("id AS seq", "if(id < 1000, 'large', concat('small_', id % 20)) AS id", "1D AS temperature")
    slices = {r.id: r.n for r in with_slices(df, "id", 300).groupBy("id").agg(F.count_distinct("_slice").alias("n")).collect()}
    assert slices.pop("large") == 4 and len(slices) == 20 and set(slices.values()) == {1}


def test_parse_rule(spark):
    # Made-up landed lines covering the parse rule's edge cases.
    lines = ["a,1,2.0,x", "a,1", "a,1.5,2", " a , 7 ,\t-3e2\r", "b,+5,NaN", "c,5,nan", "d,99999999999999999999,1",
             "e,1,.5", "f,1,1.", "", "id,timestamp,temperature", "g,-2,1e-3"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    got = {r.line_no: (r._p.ok, r._p.id, r._p.timestamp, r._p.temperature)
           for r in parse_lines(df).collect()}
    assert got[0] == (True, "a", 1, 2.0)
    assert not got[1][0] and not got[2][0] and not got[5][0] and not got[6][0]
    assert got[3] == (True, " a ", 7, -300.0)
    assert got[4][0] and math.isnan(got[4][3]) and got[4][2] == 5
    assert got[7] == (True, "e", 1, 0.5) and got[8] == (True, "f", 1, 1.0)
    assert not got[9][0] and not got[10][0] and got[11] == (True, "g", -2, 0.001)


def test_word_count(spark):
    # Made-up text lines.
    lines = spark.createDataFrame([(0, "f", 1, "hello world"), (1, "f", 2, "hello  you"), (2, "f", 3, "")],
                                  "line_id long, file_name string, line_no long, value string")
    counts = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert counts == {"hello": 2, "world": 1, "you": 1, "": 2}
    run = sorted((r.line_id, r.pos, r["count"]) for r in words.running_word_count(lines).where("word = 'hello'").collect())
    assert run == [(0, 0, 1), (1, 0, 2)]
