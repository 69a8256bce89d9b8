"""Streamed aircraft alerts after every micro-batch, against all reports so far in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np

from contrail.plans import stages
from contrail.streaming.aircraft_alerts import AircraftAlerts

START = dt.datetime(2024, 3, 1)
SCHEMA = ("leg_id long, tail_number string, carrier string, origin string, dest string, sched_dep_at timestamp, "
          "sched_arr_at timestamp, off_block_at timestamp, on_block_at timestamp")


def _plain_alerts(reports: list[tuple]) -> set[tuple]:
    kept, newest = defaultdict(list), max(r[8] for r in reports if r[8])
    for r in sorted(reports):
        own = kept[r[1]]
        if r[1] and r[7] and r[8] and (not own or r[5] > own[-1][5]):
            own.append(r)
    alerts = set()
    for own in kept.values():
        for r, after in zip(own, [*own[1:], None]):
            if after and after[3] == r[4] and None not in (r[4], after[3]) and (after[7] - r[8]) - (after[5] - r[6]) > dt.timedelta(minutes=30):
                alerts.add((r[0], "slow", r[1], r[4], r[8]))
            if (after[8] if after else newest) - r[8] > dt.timedelta(days=1):
                alerts.add((r[0], "silent", r[1], r[4], r[8]))
    return alerts


def test_alerts_hold_after_every_micro_batch(spark):
    random = np.random.default_rng(4)
    reports, clock = [], defaultdict(float)
    for leg_id in range(300):  # made-up legs; some aircraft pause for days, and some reports come again or lack values
        tail = f"N{int(random.integers(0, 12))}"
        clock[tail] = max(clock[tail], leg_id * 1.0) + random.choice([1.0, 2.0, 30.0], p=[0.6, 0.3, 0.1])
        due = START + dt.timedelta(hours=clock[tail])
        late = dt.timedelta(minutes=int(random.choice([0, 20, 90])))
        flight = dt.timedelta(hours=1)
        airports = [str(a) if a != "none" else None for a in random.choice(["XXA", "XXB", "none"], 2, p=[0.6, 0.35, 0.05])]
        times = [due, due + flight, due + late, due + flight + late]
        if random.random() < 0.05:
            times[int(random.integers(2, 4))] = None
        reports.append((leg_id, tail if random.random() > 0.05 else None, "ZZ", *airports, *times))
        if random.random() < 0.1 and len(reports) > 1:
            reports[-1] = (leg_id, *reports[-2][1:])
    writer = AircraftAlerts(stages.new_lake(spark))
    assert writer.alerts() is None
    seen, open_before, withdrawn = 0, set(), 0
    for batch_id, end in enumerate((1, 40, 130, 131, 300)):
        rows = spark.createDataFrame(reports[seen:end], SCHEMA)
        writer(rows, batch_id)
        if batch_id == 2:  # stopped and started again, with the last micro-batch repeated
            writer = AircraftAlerts(writer.lake)
            writer(rows, batch_id)
        found = [tuple(r) for r in writer.alerts().collect()]
        assert len(found) == len(set(found)) and set(found) == _plain_alerts(reports[:end])
        withdrawn += len(open_before - set(found))
        open_before, seen = set(found), end
    assert withdrawn > 0 and {kind for _, kind, *_ in open_before} == {"slow", "silent"}
