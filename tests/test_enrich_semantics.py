"""Enrichment rules on small hand-made feeds.

The first case is a small end-to-end example: five readings, then two
hotels.  The others pin one rule each: matching, ordering, defaults and
arrival-order visibility.  All readings and hotels here are made up for the
tests.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from helpers import histories, hotels, readings
from thermocell.operators import enrich, weather

TWO_CELLS_READINGS = [
    (1, "u173", "2017-04-01", 8.0),
    (2, "u173", "2017-04-01", 11.0),
    (3, "u173", "2017-04-02", -3.0),
    (4, "u179", "2017-04-01", 1.0),
    (5, "u179", "2017-04-01", 2.0),
    (6, "u179", "2017-04-01", 6.0),
]
TWO_CELLS_HOTELS = [(7, 7001, "u173"), (8, 7002, "u179")]


@pytest.mark.parametrize("form", ["asof", "snapshot"])
def test_hotels_of_two_cells_after_all_weather(spark, form):
    r, h = readings(spark, TWO_CELLS_READINGS), hotels(spark, TWO_CELLS_HOTELS)
    out = enrich.enrich_asof(r, h) if form == "asof" else enrich.enrich_snapshot(r, h)
    got = histories(out)
    assert got[7] == [("2017-04-01", 9.5), ("2017-04-02", -3.0)]
    assert got[8] == [("2017-04-01", 3.0)]
    geo = {x["seq"]: x["geohash"] for x in out.collect()}
    assert geo == {7: "u173", 8: "u179"}


def both(spark, w_rows, h_rows):
    r, h = readings(spark, w_rows), hotels(spark, h_rows)
    return histories(enrich.enrich_asof(r, h)), histories(enrich.enrich_snapshot(r, h))


def test_no_weather_gives_empty_history(spark):
    asof, snap = both(spark, [(1, "b", "d1", 5.0)], [(2, 10, "a")])
    assert asof == {2: []} and snap == {2: []}


def test_hotel_before_weather(spark):
    asof, snap = both(spark, [(2, "a", "d1", 10.0)], [(1, 10, "a")])
    assert asof == {1: []}
    assert snap == {1: [("d1", 10.0)]}


def test_resent_hotel_sees_newer_mean(spark):
    asof, _ = both(spark, [(1, "a", "d1", 10.0), (3, "a", "d1", 20.0)], [(2, 10, "a"), (4, 10, "a")])
    assert asof == {2: [("d1", 10.0)], 4: [("d1", 15.0)]}


def test_late_day_sorted_in(spark):
    asof, _ = both(spark, [(1, "a", "d2", 10.0), (2, "a", "d1", 5.0)], [(3, 10, "a")])
    assert asof == {3: [("d1", 5.0), ("d2", 10.0)]}


def test_duplicate_values_each_count(spark):
    asof, _ = both(spark, [(1, "a", "d1", 10.0), (2, "a", "d1", 10.0), (3, "a", "d1", 40.0)], [(4, 10, "a")])
    assert asof == {4: [("d1", 20.0)]}


def test_missing_temperature_counts_as_zero(spark):
    asof, _ = both(spark, [(1, "a", "d1", 10.0), (2, "a", "d1", None)], [(3, 10, "a")])
    assert asof == {3: [("d1", 5.0)]}


def test_null_cells_give_no_rows(spark):
    asof, snap = both(spark, [(1, None, "d1", 10.0)], [(2, 10, None)])
    assert asof == {} and snap == {}


def test_empty_string_is_a_cell(spark):
    asof, _ = both(spark, [(1, "", "d1", 10.0)], [(2, 10, "")])
    assert asof == {2: [("d1", 10.0)]}


def test_cells_match_exactly(spark):
    asof, snap = both(spark, [(1, "u176", "d1", 10.0)], [(2, 10, "U176"), (3, 11, "u17"), (4, 12, "u176 ")])
    assert asof == {2: [], 3: [], 4: []} and snap == asof


def test_days_order_as_text(spark):
    asof, _ = both(spark, [(1, "a", "2016-9-1", 1.0), (2, "a", "2016-10-1", 2.0)], [(3, 10, "a")])
    assert [d for d, _ in asof[3]] == ["2016-10-1", "2016-9-1"]


def test_arriving_records_are_replaced(spark):
    stale = [("2016-11-02", 7.5, None), ("2016-10-19", 11.25, None)]
    asof, snap = both(spark, [], [(1, 10, "a", stale)])
    assert asof == {1: []} and snap == {1: []}


def test_copies_of_a_message_count_once(spark):
    # The same reading landed twice, and the same hotel message twice; the
    # table readers keep one row per seq before enrichment.
    from thermocell.sources.tables import one_per_seq

    r = one_per_seq(readings(spark, [(1, "a", "d1", 10.0), (1, "a", "d1", 10.0), (2, "a", "d1", 20.0)]))
    h = one_per_seq(hotels(spark, [(3, 9, "a"), (3, 9, "a")]))
    assert histories(enrich.enrich_asof(r, h)) == {3: [("d1", 15.0)]}


def test_reading_with_cell_but_no_day_fails(spark):
    r = readings(spark, [(1, "a", None, 10.0)])
    with pytest.raises(PySparkException, match="no wthr_date"):
        weather.daily_mean(r).collect()


def test_reading_without_cell_or_day_is_dropped(spark):
    r = readings(spark, [(1, None, None, 10.0), (2, "a", "d1", 4.0)])
    rows = weather.daily_mean(r).collect()
    assert [(x["geohash"], x["day"], x["readings"]) for x in rows] == [("a", "d1", 1)]


def test_flatten_gives_one_row_per_record_and_keeps_empty(spark):
    r = readings(spark, [(1, "a", "d1", 2.0), (2, "a", "d2", 4.0)])
    h = hotels(spark, [(3, 10, "a"), (4, 11, "b")])
    rows = sorted((x["seq"], x["day"], x["temperature"]) for x in enrich.flatten(enrich.enrich_asof(r, h)).collect())
    assert rows == [(3, "d1", 2.0), (3, "d2", 4.0), (4, None, None)]


def test_enrichment_drift_matches_brute_force(spark, small_dir):
    from thermocell.plans import batch

    enriched = {r["seq"]: r for r in batch.enrich_asof(spark, small_dir).collect()}
    got = {r["seq"]: r for r in batch.hotel_enrichment_drift(spark, small_dir).collect()}
    by_id = {}
    for seq in sorted(enriched):
        by_id.setdefault(enriched[seq]["id"], []).append(seq)
    expect = {}
    for seqs in by_id.values():
        for prev, cur in zip(seqs, seqs[1:]):
            a = {x["day"]: x["temperature"] for x in enriched[cur]["temperature_records"]}
            b = {x["day"]: x["temperature"] for x in enriched[prev]["temperature_records"]}
            expect[cur] = (prev, len(a), len(a.keys() - b.keys()), len(b.keys() - a.keys()),
                           sum(1 for d in a.keys() & b.keys() if a[d] != b[d]))
    assert set(got) == set(expect)
    for seq, (prev, days, added, removed, changed) in expect.items():
        r = got[seq]
        assert (r["prev_seq"], r["days"], r["days_added"], r["days_removed"], r["days_changed"]) == (
            prev, days, added, removed, changed)


def test_only_hotels_sent_again_are_compared(spark):
    """Copies of a message are no second message, nor is one without a cell;
    hotels without an id count as one."""
    rows = [(1, 1, "a"), (2, 1, "b"), (3, 2, "a"), (3, 2, "a"), (4, 3, "a"), (5, 3, None), (6, None, "a"), (7, None, "a")]
    assert sorted(r["seq"] for r in enrich.resent_hotels(hotels(spark, rows)).collect()) == [1, 2, 6, 7]
