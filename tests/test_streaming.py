import datetime as dt
import os

from demandcast.operators import clean
from demandcast.streaming import feed_stream as fs
from tests.helpers import feed_rows


def _rows(hours, station=1, late=0):
    start = dt.datetime(2025, 1, 1)
    out = []
    for i in hours:
        t = start + dt.timedelta(hours=i)
        out.append((station, "AAA", t.date().isoformat(), t.hour, "clear", 70.0, 70.0, 50.0, 1.0, 10.0, -1, i,
                    t + dt.timedelta(hours=1 + late)))
    return out


def test_dedupe_stream_survives_restart(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    first = _rows(range(0, 30))
    # Made-up repeats and a late copy of hour 3 arrive in the second file.
    second = _rows(range(30, 50)) + _rows([3, 3]) + _rows([4], late=300)
    feed_rows(spark, first).coalesce(1).write.parquet(os.path.join(landing, "a"))
    fs.run_dedupe(fs.feed_stream(spark, landing), out, ckpt)
    feed_rows(spark, second).coalesce(1).write.parquet(os.path.join(landing, "b"))
    fs.run_dedupe(fs.feed_stream(spark, landing), out, ckpt)
    fs.run_dedupe(fs.feed_stream(spark, landing), out, ckpt)
    got = fs.read_sink(spark, f"{out}/distinct", clean.dedupe_raw_rows(feed_rows(spark, first)).schema)
    want = clean.dedupe_raw_rows(feed_rows(spark, first + second))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_daily_totals_stream_counts_repeats_once(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    feed_rows(spark, _rows(range(24))).coalesce(1).write.parquet(os.path.join(landing, "a"))
    fs.run_daily_totals(fs.feed_stream(spark, landing), out, ckpt)
    feed_rows(spark, _rows([0, 1, 2]) + _rows([24])).coalesce(1).write.parquet(os.path.join(landing, "b"))
    fs.run_daily_totals(fs.feed_stream(spark, landing), out, ckpt)
    got = {r["date"].isoformat(): r["rows"] for r in fs.daily_totals_table(spark, out).collect()}
    assert got == {"2025-01-01": 24, "2025-01-02": 1}


def test_small_files_share_a_batch_and_state_lies_on_disk(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    feed_rows(spark, _rows(range(48))).repartition(6).write.parquet(landing)
    fs.run_daily_totals(fs.feed_stream(spark, landing), out, ckpt)
    assert os.listdir(os.path.join(ckpt, "daily", "commits")).count("0") == 1
    assert "1" not in os.listdir(os.path.join(ckpt, "daily", "commits"))
    with open(os.path.join(ckpt, "daily", "offsets", "0")) as offsets:
        assert fs.ROCKSDB in offsets.read()
    assert spark.conf.get(fs.STATE_STORE) != fs.ROCKSDB
    assert {r["rows"] for r in fs.daily_totals_table(spark, out).collect()} == {24}


def test_a_batch_saves_only_the_changes_of_its_state(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    before = {name: spark.conf.get(name, None) for name in fs.STATE_SETTINGS}
    feed_rows(spark, _rows(range(24))).coalesce(1).write.parquet(landing)
    fs.run_daily_totals(fs.feed_stream(spark, landing), out, ckpt)
    saved = [name for _, _, files in os.walk(os.path.join(ckpt, "daily", "state")) for name in files]
    assert any(name.endswith(".changelog") for name in saved)
    assert before == {name: spark.conf.get(name, None) for name in fs.STATE_SETTINGS}
