"""Registered batch jobs against DuckDB over the small and the odd tables."""

import pytest

from rillet.plans import  readings, text
from tests.oracle import duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rising_alert_matches_sequential_model(spark, sf_small, odd_dir, which):
    base = sf_small if which == "small" else odd_dir
    r = duck(readings.PARSE_READINGS_SQL, base).sort_values(["sensor", "ts_ms", "line_id"])
    end = r["ts_ms"].max()
    want = set()
    for s, g in r.groupby("sensor"):
        last, deadline = None, None
        for ts, v in zip(g["ts_ms"], g["temperature"]):
            if deadline is not None and deadline <= ts:
                want.add((s, int(deadline)))
                deadline = None
            if last is None or v > last:
                if deadline is None:
                    deadline = ts + 10000
            elif v < last:
                deadline = None
            last = v
        if deadline is not None and deadline <= end:
            want.add((s, int(deadline)))
    got = {(x.sensor, int(round(x.alert_ts.timestamp() * 1000)))
           for x in readings.rising_alert(spark, base).collect()}
    assert got == want
