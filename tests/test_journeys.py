"""Earliest arrivals and late sequences against plain Python over the stored legs."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from contrail.operators import late_sequences
from contrail.plans import network_reports

DAY, CHANGE = dt.timedelta(days=1), dt.timedelta(minutes=30)


def _last_reports(data_dir: str) -> list[dict]:
    kept = {}
    for leg in pq.read_table(f"{data_dir}/aircraft_legs.parquet").to_pylist():
        key = leg["tail_number"], leg["sched_dep_at"]
        if leg["tail_number"] is not None and (key not in kept or leg["leg_id"] > kept[key]["leg_id"]):
            kept[key] = leg
    return list(kept.values())


def _plain_arrivals(legs: list[dict], hub: str) -> set[tuple]:
    legs = [leg for leg in legs if leg["origin"] is not None and leg["dest"] is not None]
    starts = {leg["sched_dep_at"].replace(hour=0, minute=0, second=0, microsecond=0) for leg in legs if leg["origin"] == hub}
    found = defaultdict(lambda: [None, None])
    for way, (leaves, arrives) in enumerate((("sched_dep_at", "sched_arr_at"), ("off_block_at", "on_block_at"))):
        usable = sorted((leg[leaves], leg[arrives], leg["origin"], leg["dest"]) for leg in legs
                        if leg[leaves] and leg[arrives] and leg[arrives] > leg[leaves])
        by_day = defaultdict(list)
        for leg in usable:
            by_day[leg[0].date()].append(leg)
        for start in starts:  # legs in order of departure: whoever can board one has arrived before
            at = {hub: start - CHANGE}
            for leg in itertools.chain(*(by_day[(start + n * DAY).date()] for n in range(3))):
                if leg[2] in at and leg[0] >= at[leg[2]] + CHANGE and leg[1] <= start + 2 * DAY:
                    at[leg[3]] = min(leg[1], at.get(leg[3], leg[1]))
            for airport, time in at.items():
                if airport != hub:
                    found[hub, start.date(), airport][way] = time.replace(tzinfo=None)
    return {(*key, *times) for key, times in found.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_earliest_arrivals_match_a_plain_search(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    hubs = [a["airport_code"] for a in pq.read_table(f"{data_dir}/airports.parquet").to_pylist() if a["is_hub"]]
    expected = set().union(*(_plain_arrivals(_last_reports(data_dir), hub) for hub in hubs))
    found = [tuple(r) for r in network_reports.earliest_arrivals_from_hub(spark, data_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_late_sequences_match_a_plain_count(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    days = defaultdict(list)
    for leg in sorted(_last_reports(data_dir), key=lambda leg: leg["sched_dep_at"]):
        if leg["off_block_at"] and leg["off_block_at"] - leg["sched_dep_at"] > dt.timedelta(minutes=15) and leg["origin"]:
            days[leg["tail_number"], leg["sched_dep_at"].date()].append(leg["origin"])
    holders = defaultdict(list)
    for (tail, _), left in days.items():
        for sequence in {s for n in range(1, len(left) + 1) for s in itertools.combinations(left, n)}:
            holders[sequence].append(tail)
    legs = spark.read.parquet(f"{data_dir}/aircraft_legs.parquet")
    for least in (1, 10):
        expected = {(s, len(t), len(set(t)), len(t) / len(holders[s[:-1]])) for s, t in holders.items() if len(s) > 1 and len(t) > least}
        found = late_sequences.frequent_sequences(late_sequences.late_departures(legs), least).collect()
        assert {(tuple(r.airports), r.days, r.aircraft, r.follow_share) for r in found} == expected and len(found) == len(expected)
        assert expected or least > 1
