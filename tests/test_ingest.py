"""Poll classification, unnesting, flattening and the request filters."""

import datetime as dt

from helpers import polls_frame
from tarmac.operators import ingest

ELEMENT = ('{"number": "QX 1", "status": "Arrived", "codeshareStatus": "%s", "isCargo": %s,'
           ' "airline": {"name": "Qair", "icao": "QQQ", "iata": "QX"},'
           ' "departure": {"airport": {"name": "Qton", "icao": "QTON", "iata": "QTN"}},'
           ' "arrival": {"scheduledTime": {"utc": "%s"}, "revisedTime": {"utc": "%s"}}}')


def element(code="IsOperator", cargo="false", sched="2026-03-01 10:05Z", rev="2026-03-01 10:06Z"):
    return ELEMENT % (code, cargo, sched, rev)


def test_empty_polls_give_no_rows_and_count_zero(spark):
    polls = polls_frame(spark, [None, "", "   ", "{}", '{"arrivals": null}', '{"arrivals": []}'],
                        statuses=[204, 200, 200, 200, 200, 200])
    assert ingest.normalize(polls).count() == 0
    counts = ingest.poll_counts(polls).collect()
    assert all(r.good for r in counts) and all(r.arrivals == 0 for r in counts)
    assert ingest.bad_polls(polls).count() == 0


def test_bad_polls_are_set_aside_with_reason(spark):
    # Made-up broken responses for the test: a cut-off body, an HTML error page
    # an array and an object with more behind it; the fifth poll is fine and must still be processed.
    polls = polls_frame(spark, ['{"arrivals": [', "<html><body>upstream error</body></html>", "[]",
                                '{"message": "Too many requests"}', '{"arrivals": [%s]}' % element(),
                                '{"arrivals": [%s]},"b":2' % element()],
                        statuses=[200, 500, 200, 429, 200, 200])
    reasons = {r.poll_id: r.reason for r in ingest.bad_polls(polls).collect()}
    assert reasons == {1: "unparseable", 2: "http_error", 3: "unparseable", 4: "http_error", 6: "unparseable"}
    assert [r.poll_id for r in ingest.normalize(polls).collect()] == [5]


def test_null_parent_gives_null_fields(spark):
    body = '{"arrivals": [{"number": "QX 2", "airline": null, "arrival": {"revisedTime": null}}]}'
    row = ingest.normalize(polls_frame(spark, [body])).first()
    assert row.airline_name is None and row.airline_icao is None
    assert row.revised_arrival_utc is None and row.status_bucket == "unknown" and row.status == "unknown"


def test_repeated_elements_keep_positions(spark):
    body = '{"arrivals": [%s, %s]}' % (element(), element())
    rows = ingest.normalize(polls_frame(spark, [body])).orderBy("position").collect()
    assert [r.position for r in rows] == [0, 1]
    assert rows[0].delay_minutes == 1.0 and rows[0].ingested_at == dt.datetime(2026, 3, 1, 10, 0)


def test_explode_keeps_element_text(spark):
    import json

    body = '{"arrivals": [%s]}' % element()
    row = ingest.exploded_arrivals(polls_frame(spark, [body])).first()
    assert json.loads(row.element) == json.loads(element())


def test_flight_class_filter_drops_codeshares_only(spark):
    body = '{"arrivals": [%s, %s, %s, {"number": "QX 9"}]}' % (
        element("IsCodeshared"), element("Unknown", "true"), element("IsOperator"))
    kept = [r.position for r in ingest.select_flight_classes(polls_frame(spark, [body])).orderBy("position").collect()]
    assert kept == [1, 2, 3]


def test_poll_window_bounds_are_inclusive(spark):
    # Polled at 10:00 with a 300 s interval: the window is 09:55 to 10:05.
    body = '{"arrivals": [%s, %s, %s, %s]}' % (
        element(sched="2026-03-01 09:40Z", rev="2026-03-01 09:55Z"),
        element(sched="2026-03-01 10:05Z", rev="junk"),
        element(sched="2026-03-01 10:05Z", rev="2026-03-01 10:06Z"),
        element(sched="junk", rev="junk"))
    kept = [r.position for r in ingest.in_poll_window(polls_frame(spark, [body])).orderBy("position").collect()]
    assert kept == [0, 1]


def test_flatten_with_iata(spark):
    body = '{"arrivals": [%s, {"number": "QX 3", "airline": {"icao": "QQQ"}}]}' % element()
    rows = ingest.flatten_with_iata(polls_frame(spark, [body])).orderBy("position").collect()
    assert (rows[0].origin_iata, rows[0].airline_iata) == ("QTN", "QX")
    assert (rows[1].origin_iata, rows[1].airline_iata, rows[1].airline_icao) == (None, None, "QQQ")


def test_odd_elements_cost_neither_the_poll_nor_each_other(spark):
    # Made-up odd bodies: a parent of the wrong type, elements that are no objects, arrivals that are no array.
    bodies = ['{"arrivals": [%s, {"number": "QX 2", "airline": "LOT"}]}' % element(), '{"arrivals": [%s, "x", 3]}' % element(),
              '{"arrivals": "none"}', '{"arrivals": {}}', '{"arrivals": []} junk', "{'arrivals': []}", '{"arrivals": []}{}']
    polls = polls_frame(spark, bodies)
    got = [(r.poll_id, r.position, r.flight_number, r.airline_name) for r in ingest.normalize(polls).orderBy("poll_id", "position").collect()]
    assert got == [(1, 0, "QX 1", "Qair"), (1, 1, "QX 2", None), (2, 0, "QX 1", "Qair"), (2, 1, None, None), (2, 2, None, None)]
    counts = {r.poll_id: (r.good, r.arrivals) for r in ingest.poll_counts(polls).collect()}
    assert counts == {1: (True, 2), 2: (True, 3), 3: (True, 0), 4: (True, 0), 5: (False, 0), 6: (False, 0), 7: (False, 0)}
    assert {(r.poll_id, r.reason) for r in ingest.bad_polls(polls).collect()} == {(5, "unparseable"), (6, "unparseable"), (7, "unparseable")}
