"""Response bodies against the contract, compared with a plain recursive validator."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from vitrine.operators.responses import ROUTES, SCHEMAS, validate_responses
from vitrine.sources.tables import read_table


def _broken(value, schema, at=""):
    schema = SCHEMAS[schema["$ref"]] if "$ref" in schema else schema
    kinds = {"string": str, "array": list, "object": dict, "integer": int, "number": (int, float)}
    if value is None and schema.get("nullable"):
        return
    if not isinstance(value, kinds[schema["type"]]) or isinstance(value, bool):
        yield at, "type"
        return
    if schema["type"] in ("integer", "number"):
        if value < schema.get("minimum", value):
            yield at, "minimum"
        if value > schema.get("maximum", value):
            yield at, "maximum"
    if schema["type"] == "string":
        if len(value) < schema.get("minLength", 0):
            yield at, "minLength"
        if len(value) > schema.get("maxLength", len(value)):
            yield at, "maxLength"
        if value not in schema.get("enum", [value]):
            yield at, "enum"
        if schema.get("format") == "date-time":
            try:
                assert re.fullmatch(r"(?i)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", value)
                dt.datetime.fromisoformat(re.sub(r"\.\d+", "", value.upper()))
            except (AssertionError, ValueError):
                yield at, "format"
    for i, item in enumerate(value if schema["type"] == "array" else []):
        yield from _broken(item, schema["items"], f"{at}/{i}")
    for name, member in schema.get("properties", {}).items():
        if name in value:
            yield from _broken(value[name], member, f"{at}/{name}")
        elif name in schema["required"]:
            yield f"{at}/{name}", "required"


def _plain(row):
    path = row["url"].split("?")[0]
    route = path if path in ROUTES else re.sub(r"/[0-9]+(?=/|$)", "/{id}", path)
    schema = ROUTES.get(route, {}).get(row["status"])
    if not schema:
        return set()
    try:
        value = row["body"] if schema.get("text") else json.loads(row["body"])
    except (TypeError, ValueError):
        return {(row["response_id"], "", "type")}
    return {(row["response_id"], *found) for found in _broken(value, schema)}


def _check(responses):
    got = [tuple(r) for r in validate_responses(responses).collect()]
    want = set().union(*(_plain(r) for r in responses.collect()))
    assert len(got) == len(set(got)) and set(got) == want
    return want


def test_recorded_responses(spark, sf001):
    assert _check(read_table(spark, sf001, "api_responses").select("response_id", "url", "status", "body"))


# made-up bodies, one for each rule
PRODUCT = {"id": 1, "name": "a", "price": 2.5, "stock": 3, "discount_pct": 0, "created_at": "2026-01-02T03:04:05Z"}
REVIEW = {"id": 1, "author": "", "rating": 5, "created_at": "2026-02-28T23:59:59.25+02:00"}
BODIES = [
    ("/healthz", 200, "ok"), ("/healthz", 200, "ok\n"), ("/healthz", 200, None), ("/healthz", 200, ""), ("/healthz", 404, "?"),
    ("/api/products?limit=2", 200, json.dumps([PRODUCT, PRODUCT | {"stock": -1, "name": "", "extra": [1]}, {}, None, 7])),
    ("/api/products", 200, '[{"id": 1.0, "stock": 1e2, "price": "2", "discount_pct": 100.5, "avg_rating": null, "review_count": null, "created_at": 5}]'),
    ("/api/products", 200, json.dumps([PRODUCT | {"created_at": t} for t in (
        "2026-02-30T00:00:00Z", "2026-01-01", "2026-01-01 00:00:00Z", "2026-01-01t00:00:00z", "2026-01-01T24:00:00Z", "2026-01-01T00:00:00", "")])),
    ("/api/products", 200, "[1, 2"), ("/api/products", 200, "null"), ("/api/products", 200, "{}"), ("/api/products", 200, "[]"), ("/api/products", 418, "x"),
    ("/api/products/discounted", 200, json.dumps({"count": -1, "products": [PRODUCT | {"stock": 0}]})),
    ("/api/products/12", 200, json.dumps(PRODUCT | {"reviews": [REVIEW, REVIEW | {"rating": 6, "comment": 5}, {"id": 0}]})),
    ("/api/products/12/reviews", 200, json.dumps([REVIEW | {"rating": True}])), ("/api/products/x", 200, "?"),
    ("/api/products/12", 404, '{"error": ""}'), ("/api/stats", 200, json.dumps({"categories": ["a", 1, None], "avg_rating": 0.5, "low_stock": 10**20})),
    ("/api/categories", 200, json.dumps([{"id": 1, "name": "🙂" * 100, "slug": "é" * 101, "product_count": 0}])),
]


def test_every_rule(spark):
    rows = [(i, *b) for i, b in enumerate(BODIES)]
    found = _check(spark.createDataFrame(rows, "response_id long, url string, status int, body string"))
    assert {k for *_, k in found} == {"required", "type", "minimum", "maximum", "minLength", "maxLength", "enum", "format"}


def test_a_schema_within_itself_is_refused(spark):
    tree = {"Tree": {"type": "object", "properties": {"below": {"$ref": "Tree"}}}}
    with pytest.raises(ValueError):
        validate_responses(spark.createDataFrame([], "response_id long, url string, status int, body string"), {"/t": {200: {"$ref": "Tree"}}}, tree)
