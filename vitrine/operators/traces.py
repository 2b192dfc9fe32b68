"""Trace-store analytics over the raw trace JSON.

Each trace row carries its spans as a JSON array and its process table as a
JSON object. ``parse_traces`` turns them into typed columns once; per-trace
logic (first span, error flags, tag lookups, tree depth, critical path) runs
as higher-order array expressions inside the JVM on that one row, and only
the per-span reports explode the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.jsonvalue import truthy, value_text
from vitrine.functions.ordering import global_top
from vitrine.functions.timeutil import duration_seconds, instant_lit
from vitrine.sources.schemas import PROCESSES, SPANS, span_schema

MISSING = "?"


def parse_traces(traces: DataFrame, spans_type=SPANS) -> DataFrame:
    """One row per distinct traceID: ``trace_id``, typed ``spans`` array and ``processes`` map.

    ``spans_type`` names the span fields to build (see ``span_schema``); the
    JSON reader skips the rest, such as long log fields. Copies of a trace
    share its id and are dropped after that, so only these fields are shuffled.
    """
    return _typed(traces, spans_type).dropDuplicates(["trace_id"])


def _typed(traces: DataFrame, spans_type) -> DataFrame:
    return traces.select(
        F.col("traceID").alias("trace_id"),
        F.coalesce(F.from_json("spans", spans_type), F.array().cast(spans_type)).alias("spans"),
        F.coalesce(F.from_json("processes", PROCESSES), F.create_map().cast(PROCESSES)).alias("processes"),
    )


def service_of(span: Column, processes: Column) -> Column:
    """serviceName of the span's process, or null when the process or name is missing."""
    return F.when(span["processID"].isNotNull(), F.try_element_at(processes, span["processID"])["serviceName"])


def _last_tag(tags: Column, key: str) -> Column:
    """Value of the last tag with ``key`` (later tags override earlier ones)."""
    return F.try_element_at(F.filter(tags, lambda t: t["key"] == F.lit(key)), F.lit(-1))["value"]


def span_in_error(span: Column) -> Column:
    """True when any tag of the span is ``error`` with a truthy value."""
    return F.exists(F.coalesce(span["tags"], F.array()), lambda t: (t["key"] == F.lit("error")) & truthy(t["value"]))


def explode_spans(parsed: DataFrame) -> DataFrame:
    """One row per span with its trace id, 0-based position and resolved service."""
    exploded = parsed.select("trace_id", "processes", F.posexplode("spans").alias("position", "span"))
    return exploded.select(
        "trace_id", F.col("position").cast("int"), "span",
        service_of(F.col("span"), F.col("processes")).alias("service_name"),
    )


def read_spans(traces: DataFrame) -> DataFrame:
    """Flatten traces to one row per span with service, operation and timing."""
    fields = span_schema("spanID", "operationName", "startTime", "duration", "processID", count_only=("tags", "logs"))
    s = explode_spans(parse_traces(traces, fields))
    span = F.col("span")
    return s.select(
        "trace_id", "position", span["spanID"].alias("span_id"),
        F.coalesce("service_name", F.lit(MISSING)).alias("service"),
        F.coalesce(span["operationName"], F.lit(MISSING)).alias("operation"),
        span["startTime"].alias("start_us"),
        F.coalesce(span["duration"], F.lit(0).cast("long")).alias("duration_us"),
        span["processID"].alias("process_id"),
        F.size(F.coalesce(span["tags"], F.array())).cast("int").alias("tag_count"),
        F.size(F.coalesce(span["logs"], F.array())).cast("int").alias("log_count"),
    )


def list_services(traces: DataFrame) -> DataFrame:
    """Services that spans resolve to, with their span counts."""
    s = explode_spans(parse_traces(traces, span_schema("processID"))).filter(F.col("service_name").isNotNull())
    return s.groupBy(F.col("service_name").alias("service")).agg(F.count(F.lit(1)).alias("span_count"))


def trace_summaries(traces: DataFrame) -> DataFrame:
    """Per trace: span count, start and duration of the first listed span, and an error flag."""
    t = _typed(traces, span_schema("startTime", "duration", "tags"))
    first = F.try_element_at("spans", F.lit(1))
    dur = F.coalesce(first["duration"], F.lit(0).cast("long"))
    return t.select(
        "trace_id",
        F.size("spans").cast("int").alias("span_count"),
        F.coalesce(first["startTime"], F.lit(0).cast("long")).alias("start_us"),
        dur.alias("duration_us"),
        (dur / F.lit(1000.0)).alias("duration_ms"),
        F.exists("spans", span_in_error).alias("has_error"),
    ).dropDuplicates(["trace_id"])


def span_details(traces: DataFrame, trace_ids: DataFrame | None = None) -> DataFrame:
    """Per span: service, operation, milliseconds, error flag and HTTP status (last tag wins).

    ``trace_ids`` (a one-column DataFrame) restricts the result to some traces.
    """
    if trace_ids is not None:
        traces = traces.join(trace_ids.select(F.col(trace_ids.columns[0]).alias("traceID")).distinct(), "traceID", "left_semi")
    s = explode_spans(parse_traces(traces, span_schema("operationName", "duration", "processID", "tags")))
    tags = F.coalesce(F.col("span")["tags"], F.array())
    err = _last_tag(tags, "error")
    status = _last_tag(tags, "http.status_code")
    return s.select(
        "trace_id", "position",
        F.coalesce("service_name", F.lit(MISSING)).alias("service"),
        F.coalesce(F.col("span")["operationName"], F.lit(MISSING)).alias("operation"),
        (F.coalesce(F.col("span")["duration"], F.lit(0).cast("long")) / F.lit(1000.0)).alias("duration_ms"),
        F.coalesce(truthy(err), F.lit(False)).alias("error"),
        F.when(truthy(status), value_text(status)).alias("http_status"),
    )


LOG_KEYS = ("message", "error", "event")


def span_log_messages(traces: DataFrame) -> DataFrame:
    """The message, error and event fields of span logs, in their original order."""
    s = explode_spans(parse_traces(traces, span_schema("processID", "logs")))
    logs = s.select(
        "trace_id", F.col("position").alias("span_position"),
        F.posexplode(F.coalesce(F.col("span")["logs"], F.array())).alias("log_position", "log"),
    )
    fields = logs.select(
        "trace_id", "span_position", F.col("log_position").cast("int"),
        F.posexplode(F.coalesce(F.col("log")["fields"], F.array())).alias("field_position", "field"),
    )
    return fields.filter(F.col("field")["key"].isin(*LOG_KEYS)).select(
        "trace_id", "span_position", "log_position", F.col("field_position").cast("int"),
        F.col("field")["key"].alias("key"), value_text(F.col("field")["value"]).alias("value"),
    )


def find_traces(
    traces: DataFrame,
    service: str,
    now,
    lookback: str = "1h",
    tags: dict[str, str] | None = None,
    limit: int = 10,
) -> DataFrame:
    """The newest traces with a span of ``service`` in the window carrying all ``tags``.

    Qualification is a per-trace ``exists`` over its spans; the newest
    ``limit`` traces are kept with a top-k and returned whole, one row per span.
    """
    t = parse_traces(traces, span_schema("spanID", "startTime", "processID", "tags"))
    end = instant_lit(now)
    end_us = F.unix_micros(end)
    start_us = end_us - F.lit(duration_seconds(lookback) * 1_000_000)
    wanted = dict(tags or {})

    def matches(span: Column) -> Column:
        cond = (service_of(span, F.col("processes")) == F.lit(service)) & span["startTime"].between(start_us, end_us)
        for key, value in wanted.items():
            cond = cond & F.exists(F.coalesce(span["tags"], F.array()), _tag_equals(key, value))
        return cond

    qualified = t.filter(F.exists("spans", matches)).withColumn(
        "_first_start", F.array_min(F.transform("spans", lambda s: s["startTime"]))
    )
    top = global_top(qualified, [F.col("_first_start").desc_nulls_first(), F.col("trace_id").asc()], limit, "trace_rank")
    out = top.select("trace_id", "trace_rank", F.posexplode("spans").alias("position", "span"))
    return out.select(
        "trace_id", F.col("trace_rank").cast("int"), F.col("position").cast("int"), F.col("span")["spanID"].alias("span_id")
    )


def _tag_equals(key: str, value: str):
    return lambda tag: (tag["key"] == F.lit(key)) & (value_text(tag["value"]) == F.lit(value))


def service_error_rates(traces: DataFrame) -> DataFrame:
    """Per service: traces it appears in and those where one of its spans is in error.

    Each trace contributes its distinct services (computed on the row, no
    shuffle), so the only shuffle is the final, partially aggregated count.
    """
    t = parse_traces(traces, span_schema("processID", "tags"))

    def svc(s):
        return F.coalesce(service_of(s, F.col("processes")), F.lit(MISSING))

    per_trace = t.select(
        F.array_distinct(F.transform("spans", svc)).alias("services"),
        F.array_distinct(F.transform(F.filter("spans", span_in_error), svc)).alias("error_services"),
    )
    rows = per_trace.select(
        F.explode("services").alias("service"),
        "error_services",
    ).select("service", F.array_contains("error_services", F.col("service")).alias("err"))
    agg = rows.groupBy("service").agg(F.count(F.lit(1)).alias("traces"), F.count_if("err").alias("error_traces"))
    return agg.select("service", "traces", "error_traces", (F.col("error_traces") / F.col("traces")).alias("error_rate"))


def operation_latency(traces: DataFrame) -> DataFrame:
    """Span counts and latency figures per service and operation."""
    s = explode_spans(parse_traces(traces, span_schema("operationName", "duration", "processID")))
    d = F.col("span")["duration"]
    keyed = s.select(
        F.coalesce("service_name", F.lit(MISSING)).alias("service"),
        F.coalesce(F.col("span")["operationName"], F.lit(MISSING)).alias("operation"),
        d.alias("d"),
    )
    agg = keyed.groupBy("service", "operation").agg(
        F.count(F.lit(1)).alias("spans"), F.count("d").alias("timed"),
        F.avg("d").alias("_mean"), F.max("d").alias("_max"), F.sum("d").alias("_sum"),
    )
    return agg.select(
        "service", "operation", "spans", "timed",
        (F.col("_mean") / 1000.0).alias("mean_ms"), (F.col("_max") / 1000.0).alias("max_ms"),
        (F.coalesce(F.col("_sum"), F.lit(0)) / 1000.0).alias("total_ms"),
    )


def http_status_breakdown(traces: DataFrame) -> DataFrame:
    """Span counts per service and HTTP status (the last truthy status tag)."""
    s = explode_spans(parse_traces(traces, span_schema("processID", "tags")))
    status = _last_tag(F.coalesce(F.col("span")["tags"], F.array()), "http.status_code")
    keyed = s.select(
        F.coalesce("service_name", F.lit(MISSING)).alias("service"),
        F.when(truthy(status), value_text(status)).alias("status"),
    )
    return keyed.groupBy("service", "status").agg(F.count(F.lit(1)).alias("spans"))


def span_latency_quantiles(traces: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 span duration per service.

    ``percentile_approx`` merges per-task quantile summaries; with the default
    accuracy each returned duration's rank is within 0.01% of the exact rank.
    """
    s = explode_spans(parse_traces(traces, span_schema("duration", "processID"))).filter(F.col("span")["duration"].isNotNull())
    keyed = s.select(F.coalesce("service_name", F.lit(MISSING)).alias("service"), F.col("span")["duration"].alias("d"))
    agg = keyed.groupBy("service").agg(
        F.count(F.lit(1)).alias("spans"),
        F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "service", "spans",
        F.col("q")[0].cast("long").alias("p50_us"), F.col("q")[1].cast("long").alias("p95_us"),
        F.col("q")[2].cast("long").alias("p99_us"),
    )


def _with_parents(spans: DataFrame) -> DataFrame:
    """``spans(trace_id, position, span, ...)`` with ``parent``, the position of the span's parent, or null for a root.

    The parent is the first listed span whose id equals that of the span's
    first ``CHILD_OF`` reference. Each span is listed under its own id and
    under its parent's, so that they meet by id: the work grows with the
    number of spans, however many of them one trace has.
    """
    span = F.col("span")
    child_of = F.filter(F.coalesce(span["references"], F.array()), lambda r: r["refType"] == F.lit("CHILD_OF"))
    whole = F.struct(*(c for c in spans.columns if c not in ("trace_id", "position")))
    links = spans.select("trace_id", "position", F.inline(F.array(
        F.struct(span["spanID"].alias("id"), F.when(F.lit(False), whole).alias("child")),
        F.struct(F.try_element_at(child_of, F.lit(1))["spanID"].alias("id"), whole.alias("child")),
    )))
    first = F.min(F.when(F.col("child").isNull() & F.col("id").isNotNull(), F.col("position"))).over(Window.partitionBy("trace_id", "id"))
    return links.withColumn("parent", first).filter("child is not null").select("trace_id", "position", "child.*", "parent")


# Pointer jumping over `up`, the 1-based places of the parents (0 for a top span):
# every span points at an ancestor and knows its distance to it; top spans point
# at themselves. After ceil(log2(n)) + 1 rounds every span that is not caught in
# a cycle points at its top span.
_JUMP = """
aggregate(
  sequence(0, cast(ceil(log2(size(up) + 1)) as int) + 1),
  named_struct(
    'a', transform(up, (p, i) -> if(p = 0, i + 1, p)),
    'd', transform(up, p -> if(p = 0, 0, 1))),
  (acc, _) -> named_struct(
    'a', transform(acc.a, x -> try_element_at(acc.a, x)),
    'd', transform(acc.d, (dd, i) -> dd + if(try_element_at(acc.a, i + 1) = i + 1, 0, try_element_at(acc.d, try_element_at(acc.a, i + 1))))))
"""


def _with_tops(nodes: DataFrame) -> DataFrame:
    """``trace_id, nodes, jump`` from rows ``trace_id, node``, where a node has ``position`` and ``up``.

    ``jump`` holds the place of each node's top span and the distance to it.
    """
    trees = nodes.groupBy("trace_id").agg(F.array_sort(F.collect_list("node")).alias("nodes"))
    # bound to a lambda variable, so that the optimiser cannot copy the loop into the expressions that use it
    jump = F.expr(f"element_at(transform(array(transform(nodes, n -> n.up)), up -> {_JUMP}), 1)")
    return trees.select("trace_id", "nodes", jump.alias("jump"))


def span_depths(traces: DataFrame) -> DataFrame:
    """Each span's depth in its trace tree and the root it reaches via CHILD_OF references.

    Parents are found by a shuffle on span ids, depths by O(n log n) array
    operations on their positions; spans in a reference cycle get null depth
    and root.
    """
    parsed = parse_traces(traces, span_schema("spanID", "references"))
    spans = _with_parents(parsed.select("trace_id", F.posexplode("spans").alias("position", "span")))
    node = F.struct("position", (F.coalesce("parent", F.lit(-1)) + 1).alias("up"), F.col("span.spanID").alias("span_id"))
    found = """inline(element_at(transform(array(jump), j -> transform(nodes, (n, i) -> named_struct(
        'position', n.position, 'span_id', n.span_id,
        'depth', if(try_element_at(nodes, try_element_at(j.a, i + 1)).up = 0, try_element_at(j.d, i + 1), null),
        'root_span_id', if(try_element_at(nodes, try_element_at(j.a, i + 1)).up = 0, try_element_at(nodes, try_element_at(j.a, i + 1)).span_id, null)))), 1))"""
    return _with_tops(spans.select("trace_id", node.alias("node"))).select("trace_id", F.expr(found))


def trace_critical_path(traces: DataFrame) -> DataFrame:
    """The chain of spans that ends each trace: from the root that finishes last,
    repeatedly the child that finishes last; ties go to the span listed first.

    One row per step: trace_id, step (0-based from the root), position, span_id,
    service, operation, start_us, end_us, and self_us, the part of the span's
    time not covered by the next step.

    Of the children of each span only the last to finish keeps its link; the
    path is then all spans whose links lead up to the last root.
    """
    fields = span_schema("spanID", "references", "startTime", "duration", "processID", "operationName")
    spans = _with_parents(explode_spans(parse_traces(traces, fields)))
    start, duration = (F.coalesce(F.col("span")[name], F.lit(0).cast("long")) for name in ("startTime", "duration"))
    timed = spans.select(
        "trace_id", "position", "parent", start.alias("start_us"), (start + duration).alias("end_us"), duration.alias("duration"),
        F.col("span.spanID").alias("span_id"), F.coalesce("service_name", F.lit(MISSING)).alias("service"),
        F.coalesce(F.col("span.operationName"), F.lit(MISSING)).alias("operation"),
    )
    last = F.max(F.struct("end_us", (-F.col("position")).alias("listed"))).over(Window.partitionBy("trace_id", "parent"))
    chosen = timed.withColumn("chosen", last["listed"] == -F.col("position"))
    details = F.struct("span_id", "service", "operation", "start_us", "end_us", "duration")
    node = F.struct(
        "position", F.when(F.col("chosen"), F.coalesce("parent", F.lit(-1)) + 1).otherwise(0).alias("up"),
        (F.col("chosen") & F.col("parent").isNull()).alias("is_last_root"), F.when(F.col("chosen"), details).alias("span"),
    )
    path = """element_at(transform(array(jump), j -> array_sort(filter(
        transform(nodes, (n, i) -> if(try_element_at(nodes, try_element_at(j.a, i + 1)).is_last_root,
            named_struct('step', try_element_at(j.d, i + 1), 'position', n.position, 'span', n.span), null)),
        s -> s is not null))), 1)"""
    paths = _with_tops(chosen.select("trace_id", node.alias("node"))).select("trace_id", F.expr(path).alias("path"))
    next_duration = "coalesce(try_element_at(path, s.step + 2).span.duration, 0)"
    return paths.select("trace_id", F.expr(f"""inline(transform(path, s -> named_struct(
        'step', s.step, 'position', s.position, 'span_id', s.span.span_id, 'service', s.span.service, 'operation', s.span.operation,
        'start_us', s.span.start_us, 'end_us', s.span.end_us,
        'self_us', greatest(s.span.end_us - s.span.start_us - {next_duration}, 0L))))"""))


def service_dependencies(traces: DataFrame) -> DataFrame:
    """Calls between services: spans whose parent span belongs to another service.

    Per pair of services the calls, the traces with such a call and the calls
    in error. Each span is listed under its own id and under its parent's, so
    that parents and children meet within the trace's task without a join;
    of spans that share an id the first listed is the parent.
    """
    s = explode_spans(parse_traces(traces, span_schema("spanID", "references", "processID", "tags")))
    span = F.col("span")
    child_of = F.filter(F.coalesce(span["references"], F.array()), lambda r: r["refType"] == F.lit("CHILD_OF"))
    spans = s.select(
        "trace_id", "position", F.coalesce("service_name", F.lit(MISSING)).alias("service"),
        F.coalesce(span_in_error(span), F.lit(False)).alias("error"),
        F.explode(F.array(
            F.struct(span["spanID"].alias("id"), F.lit(False).alias("called")),
            F.struct(F.try_element_at(child_of, F.lit(1))["spanID"].alias("id"), F.lit(True).alias("called")),
        )).alias("link"),
    ).filter(F.col("link")["id"].isNotNull())
    parent = F.min(F.when(~F.col("link")["called"], F.struct("position", "service")))
    calls = spans.withColumn("caller", parent.over(Window.partitionBy("trace_id", "link.id"))["service"]).filter(
        F.col("link")["called"] & (F.col("caller") != F.col("service"))
    )
    per_trace = calls.groupBy("trace_id", "caller", F.col("service").alias("callee")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("error").alias("error_calls")
    )
    return per_trace.groupBy("caller", "callee").agg(
        F.sum("calls").alias("calls"), F.count(F.lit(1)).alias("traces"), F.sum("error_calls").alias("error_calls")
    )


def operation_self_time(traces: DataFrame) -> DataFrame:
    """Per service and operation its spans, their total time, and the part that no direct child covers.

    A span's parent is the first listed span with the id of its first
    ``CHILD_OF`` reference. Parents and children meet by that id, then the
    children of a span are put in order and each adds what earlier ones have
    not covered, so the work grows with a trace's spans and not with their pairs.
    """
    s = explode_spans(parse_traces(traces, span_schema("spanID", "operationName", "references", "startTime", "duration", "processID")))
    span = F.col("span")
    child_of = F.filter(F.coalesce(span["references"], F.array()), lambda r: r["refType"] == F.lit("CHILD_OF"))
    start = F.coalesce(span["startTime"], F.lit(0))
    named = F.struct(F.coalesce("service_name", F.lit(MISSING)).alias("service"), F.coalesce(span["operationName"], F.lit(MISSING)).alias("operation"))
    spans = s.select(
        "trace_id", "position", named.alias("owner"), start.alias("start"), (start + F.greatest(F.coalesce(span["duration"], F.lit(0)), F.lit(0))).alias("end"),
        F.explode(F.array(
            F.struct(span["spanID"].alias("id"), F.lit(False).alias("child")),
            F.struct(F.try_element_at(child_of, F.lit(1))["spanID"].alias("id"), F.lit(True).alias("child")),
        )).alias("link"),
    ).filter("not link.child or link.id is not null")
    first = F.min(F.when(~F.col("link.child") & F.col("link.id").isNotNull(), F.struct("position", "start", "end", "owner")))
    placed = spans.withColumn("parent", first.over(Window.partitionBy("trace_id", "link.id"))).filter("not link.child or parent.position <> position")

    is_child = F.col("link.child")
    inside = placed.select(
        "trace_id", F.when(is_child, F.col("parent.position")).otherwise(F.col("position")).alias("of"), F.when(is_child, F.col("parent.owner")).otherwise(F.col("owner")).alias("owner"),
        F.when(~is_child, F.col("end") - F.col("start")).alias("duration"),
        F.when(is_child, F.greatest("start", "parent.start")).alias("low"), F.when(is_child, F.least("end", "parent.end")).alias("high"),
    )
    earlier = Window.partitionBy("trace_id", "of").orderBy(F.col("low").asc_nulls_first(), "high").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.coalesce(F.max("high").over(earlier), F.col("low"))
    covered = F.greatest(F.col("high") - F.greatest("low", seen), F.lit(0))
    sums = inside.withColumn("covered", F.coalesce(covered, F.lit(0))).groupBy("owner.service", "owner.operation").agg(
        F.count("duration").alias("spans"), F.sum("duration").alias("total_us"), F.sum("covered").alias("covered")
    )
    return sums.select("service", "operation", "spans", "total_us", (F.col("total_us") - F.col("covered")).alias("self_us"))
