"""Alerts for silent servers, batch by batch."""

from __future__ import annotations

import datetime as dt

from logsift.streaming import silence

START = dt.datetime(2031, 7, 1)


def _at(hours):
    return START + dt.timedelta(hours=hours)


def test_alerts_come_during_the_silence_and_once(spark, scratch):
    files = spark.createDataFrame([(10, 1), (20, 2), (30, 3)], "file_id bigint, server_id bigint")
    table = f"{scratch}/alerts"
    write = silence.alert_batch(table, files, hours=48)

    def batch(number, *heard):
        write(spark.createDataFrame([(f, _at(h)) for f, h in heard], "file_id bigint, received_at timestamp"), number)
        rows = silence.silences(spark, table).collect()
        assert all(r["alert_at"] - r["last_received"] == dt.timedelta(hours=48) for r in rows)
        return {(r["server_id"], r["last_received"], r["resumed_at"]) for r in rows}

    assert batch(0, (10, 0), (20, 1), (10, 48), (99, 500)) == set()
    assert batch(1, (10, 49)) == set()  # exactly 48 hours are no silence
    assert batch(2, (10, 50)) == {(2, _at(1), None)}
    assert batch(3, (10, 60)) == {(2, _at(1), None)}
    assert batch(3, (10, 900)) == {(2, _at(1), None)}  # a replay after a restart
    assert batch(4) == {(2, _at(1), None)}
    ended = {(2, _at(1), _at(70))}
    assert batch(5, (20, 70), (10, 71)) == ended
    # A silence that begins and ends within one batch.
    assert batch(6, (20, 80), (20, 200), (10, 100), (10, 140), (10, 180)) == ended | {(2, _at(80), _at(200))}
    first_alert = spark.read.parquet(f"{table}/changes/batch_id=3")
    assert first_alert.count() == 0
