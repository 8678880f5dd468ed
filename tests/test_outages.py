"""Outages of stations against all pairs of stations, hour by hour."""

import datetime as dt
from collections import defaultdict

import pytest
from demandcast.plans import jobs

HOUR = dt.timedelta(hours=1)


def outages(reports, cities):
    """What feed_outages returns, from the hours that each station reported."""
    spine = {s: {min(hs) + i * HOUR for i in range(int((max(hs) - min(hs)) / HOUR) + 1)} for s, hs in reports.items()}
    found = set()
    for s, hours in reports.items():
        missing = sorted(spine[s] - hours)
        starts = [h for h in missing if h - HOUR not in spine[s] - hours]
        for first in starts:
            run = [first]
            while run[-1] + HOUR in spine[s] - hours:
                run.append(run[-1] + HOUR)
            city = cities.get(s)
            peers = [p for p in reports if p != s and city and cities.get(p) == city and spine[p].issuperset(run)]
            found.add((s, first, run[-1], len(run), city, len(peers), sum(reports[p].isdisjoint(run) for p in peers)))
    return found


@pytest.mark.parametrize("table", ["small", "odd"])
def test_outages_of_the_feed(spark, table, request):
    folder = request.getfixturevalue(table)
    reports = defaultdict(set)
    for r in jobs.dedupe_raw_rows(spark, folder).select("station_id", "date", "hr").distinct().collect():
        reports[r["station_id"]].add(dt.datetime.combine(r["date"], dt.time(r["hr"])))
    cities = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/stations.parquet").select("station_id", "city_code").collect()}
    found = [tuple(r) for r in jobs.feed_outages(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == outages(reports, cities)
