"""Declared schemas of the catalogue tables and of the JSON payloads."""

from __future__ import annotations

from pyspark.sql import types as T

CATEGORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("slug", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("stock", T.IntegerType()),
    T.StructField("discount_pct", T.DecimalType(5, 2)),
    T.StructField("created_at", T.TimestampType()),
])

REVIEWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

CATALOG = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "shop_orders": SHOP_ORDERS,
}

# NOT NULL columns of each catalogue table, as the database declares them.
NOT_NULL = {
    "categories": ["id", "name", "slug"],
    "products": ["id", "name", "price", "stock"],
    "reviews": ["id", "author", "rating"],
    "shop_orders": ["id", "quantity", "status"],
}

# Trace-store span JSON (one element of a trace's `spans` array).
_KV = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("value", T.StringType()),
])
SPAN = T.StructType([
    T.StructField("traceID", T.StringType()),
    T.StructField("spanID", T.StringType()),
    T.StructField("operationName", T.StringType()),
    T.StructField("references", T.ArrayType(T.StructType([
        T.StructField("refType", T.StringType()),
        T.StructField("traceID", T.StringType()),
        T.StructField("spanID", T.StringType()),
    ]))),
    T.StructField("startTime", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("processID", T.StringType()),
    T.StructField("tags", T.ArrayType(_KV)),
    T.StructField("logs", T.ArrayType(T.StructType([
        T.StructField("timestamp", T.LongType()),
        T.StructField("fields", T.ArrayType(_KV)),
    ]))),
])
SPANS = T.ArrayType(SPAN)

# Light element types for when only the number of tags or logs is needed.
_COUNT_ONLY = {
    "tags": T.ArrayType(T.StructType([T.StructField("key", T.StringType())])),
    "logs": T.ArrayType(T.StructType([T.StructField("timestamp", T.LongType())])),
}


def span_schema(*fields: str, count_only: tuple[str, ...] = ()) -> T.ArrayType:
    """The spans array type restricted to ``fields``, so the JSON reader builds
    only what a report uses. Fields in ``count_only`` get a minimal element type."""
    chosen = []
    for f in SPAN.fields:
        if f.name in count_only:
            chosen.append(T.StructField(f.name, _COUNT_ONLY[f.name]))
        elif f.name in fields:
            chosen.append(f)
    return T.ArrayType(T.StructType(chosen))
PROCESSES = T.MapType(T.StringType(), T.StructType([T.StructField("serviceName", T.StringType())]))

PR_USER = T.StructType([T.StructField("login", T.StringType())])
PR_BASE = T.StructType([T.StructField("ref", T.StringType())])
PR_HEAD = T.StructType([T.StructField("ref", T.StringType()), T.StructField("sha", T.StringType())])
PR_FILES = T.ArrayType(T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("additions", T.IntegerType()),
    T.StructField("deletions", T.IntegerType()),
    T.StructField("patch", T.StringType()),
]))

SELECTORS = T.ArrayType(T.StructType([
    T.StructField("suite", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("reason", T.StringType()),
]))

# Test results as the reports read them (the per-result log link is not parsed).
TEST_RESULTS = T.ArrayType(T.StructType([
    T.StructField("suite", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("duration_seconds", T.IntegerType()),
]))

CONTRACT_RUN = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("inProgress", T.BooleanType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("testCaseResults", T.ArrayType(T.StructType([
        T.StructField("operationName", T.StringType()),
        T.StructField("testStepResults", T.ArrayType(T.StructType([
            T.StructField("success", T.BooleanType()),
            T.StructField("message", T.StringType()),
        ]))),
    ]))),
])

EVIDENCE = T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("relevance", T.StringType()),
    T.StructField("redacted", T.BooleanType()),
]))

# Evidence items read for their ids only (grounding, provenance): messages are skipped.
EVIDENCE_IDS = T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))

DIAGNOSES = T.ArrayType(T.StructType([
    T.StructField("probable_cause", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("evidence_refs", T.ArrayType(T.StringType())),
    T.StructField("suggested_fix", T.StringType()),
]))
