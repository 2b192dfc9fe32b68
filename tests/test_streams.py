"""Streams whose published results are replaced by late arrivals. All events and spans here are made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from vitrine.streaming import assembly, cycles, orders, published
from vitrine.streaming.events import EVENT_SCHEMA

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _event(id_, type_, minute, cycle="c"):
    return (id_, "env", type_, None, None, "m", None, T0 + dt.timedelta(minutes=minute), cycle)


def test_late_events_move_a_cycle_both_ways(spark):
    base = tempfile.mkdtemp(prefix="run-")
    steps = [
        ([_event(1, "Provisioned", 30), _event(2, "Ready", 20)], (30, None, True)),  # ready before it was provisioned
        ([_event(3, "Ready", 50), _event(2, "Ready", 20)], (30, 50, True)),
        ([_event(4, "Provisioned", 10)], (10, 20, False)),  # the start moves back, an older ready time counts
        ([_event(5, "Provisioned", 2), _event(6, "Ready", 2, None), _event(7, "Ready", 1, "other")], (2, 20, True)),
    ]
    for n, (events, (start, ready, late)) in enumerate(steps):
        spark.createDataFrame(events, EVENT_SCHEMA).coalesce(1).write.parquet(f"{base}/in/{n}")
        query = cycles.run_provisioning_watch(spark, f"{base}/in/*", f"{base}/out", f"{base}/ck")  # a restart for every step
        query.processAllAvailable()
        query.stop()
        (row,) = cycles.current_provisioning(spark, f"{base}/out").collect()
        at = [None if m is None else (T0 + dt.timedelta(minutes=m)).timestamp() for m in (start, ready)]
        assert [t and t.timestamp() for t in (row.provisioned_at, row.ready_at)] == at and row.timed_out is late


def test_snapshots_hold_the_latest_rows(spark):
    sink = tempfile.mkdtemp(prefix="run-")
    publish = published.publisher(sink, ["k"], every=2)
    assert published.current(spark, sink, ["k"]) is None
    for n, part in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("a", 4)], [("b", 5)]]):
        publish(spark.createDataFrame(part, "k string, v int"), n)
        publish(spark.createDataFrame(part, "k string, v int"), n)  # a batch that runs again replaces itself
    assert {tuple(r) for r in published.current(spark, sink, ["k"]).collect()} == {("a", 4), ("b", 5), ("c", 3)}


def test_a_late_span_replaces_a_published_trace(spark):
    base = tempfile.mkdtemp(prefix="run-")

    def span(position, start, duration, process, error=None):
        tags = [{"key": "error", "type": "x", "value": error}] if error else []
        return ("t", position, json.dumps({"startTime": start, "duration": duration, "processID": process, "tags": tags}), '{"p1": {"serviceName": "shop"}}')

    steps = [
        ([span(1, 50, 10, "p1"), span(1, 50, 10, "p1"), span(0, 40, None, "p1", '""')], ("t", 2, 40, 60, 1, False)),
        ([span(2, 10, 500, "p9", '"false"'), span(0, 40, None, "p1", '""')], ("t", 3, 10, 510, 2, True)),
    ]
    for n, (spans, want) in enumerate(steps):
        spark.createDataFrame(spans, assembly.SPAN_SCHEMA).coalesce(1).write.parquet(f"{base}/in/{n}")
        query = assembly.run_trace_assembly(spark, f"{base}/in/*", f"{base}/out", f"{base}/ck", quiet_seconds=0.5)
        assembly.wait_until_quiet(query, 0.5)
        query.stop()
        assert [tuple(r) for r in assembly.current_traces(spark, f"{base}/out").collect()] == [want]


def test_the_state_of_a_published_trace_is_dropped(spark):
    base = tempfile.mkdtemp(prefix="run-")
    span = json.dumps({"startTime": 5, "duration": 1, "processID": "p1", "tags": []})
    spans = [(f"t{n}", position, span, "{}") for n in range(50) for position in range(2)]
    spark.createDataFrame(spans, assembly.SPAN_SCHEMA).coalesce(1).write.parquet(f"{base}/in/0")
    query = assembly.run_trace_assembly(spark, f"{base}/in/*", f"{base}/out", f"{base}/ck", quiet_seconds=0.5)
    assembly.wait_until_quiet(query, 0.5)
    left = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    query.stop()
    assert left < 10  # the clock's own rows
    assert {tuple(r) for r in assembly.current_traces(spark, f"{base}/out").collect()} == {(f"t{n}", 2, 5, 6, 1, False) for n in range(50)}


def test_many_products_share_state_entries(spark):
    base = tempfile.mkdtemp(prefix="run-")
    stock = {n: n % 7 for n in range(3000)}
    products = spark.createDataFrame(list(stock.items()), "id bigint, stock int")
    placed = spark.createDataFrame([(100,)], "id bigint")
    wanted = [(seq, 1 + seq * 7919 % 2999, 1 + seq % 4) for seq in range(1, 9001)]
    want = set()
    for seq, product, quantity in wanted:
        accepted = quantity <= stock[product]
        stock[product] -= quantity * accepted
        want.add((seq, 201 if accepted else 409, 100 + seq if accepted else None))
    for n, part in enumerate([wanted[:4000], wanted[4000:]]):
        rows = [(seq, T0, "POST", "/api/orders", json.dumps({"product_id": product, "quantity": quantity})) for seq, product, quantity in reversed(part)]
        spark.createDataFrame(rows, orders.REQUEST_SCHEMA).repartition(3).write.parquet(f"{base}/in/{n}")  # several files, in no order
        query = orders.run_order_allocation(spark, f"{base}/in/*", products, placed, f"{base}/out", f"{base}/ck", max_files_per_trigger=None)
        query.processAllAvailable()
        entries = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["numInputRows"])
        query.stop()
        assert entries <= orders.STOCK_ENTRIES
    assert {(r.seq, r.code, r.order_id) for r in spark.read.parquet(f"{base}/out/outcomes").collect()} == want
