"""Check recorded response bodies against the response schemas of the API contract.

A contract is compiled into a numbered list of schema nodes. Each body is
parsed once and then walked down, one level of the schema at a time: a value
turns into its violations and into the members or items below it. All levels
run in one pass without a shuffle; only the final de-duplication has one.
"""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ID = {"type": "integer", "minimum": 1}
_COUNT = {"type": "integer", "minimum": 0}
_INTEGER = {"type": "integer"}
_NUMBER = {"type": "number"}
_TEXT = {"type": "string"}
_TEXT_OR_NULL = {"type": "string", "nullable": True}
_TIME = {"type": "string", "format": "date-time"}


def _object(optional: dict | None = None, **required: dict) -> dict:
    return {"type": "object", "required": list(required), "properties": {**required, **(optional or {})}}


def _list_of(name: str) -> dict:
    return {"type": "array", "items": {"$ref": name}}


# the objects that the API returns
SCHEMAS = {
    "Category": _object(
        id=_ID, name={"type": "string", "minLength": 1, "maxLength": 100}, slug={"type": "string", "minLength": 1, "maxLength": 100}, product_count=_COUNT
    ),
    "Product": _object(
        {"description": _TEXT_OR_NULL, "category_name": _TEXT_OR_NULL, "avg_rating": {"type": "number", "minimum": 1, "maximum": 5, "nullable": True}, "review_count": _COUNT},
        id=_ID, name={"type": "string", "minLength": 1}, price={"type": "number", "minimum": 0}, stock=_COUNT,
        discount_pct={"type": "number", "minimum": 0, "maximum": 100}, created_at=_TIME,
    ),
    "ProductDetail": _object(
        {"description": _TEXT_OR_NULL, "category_name": _TEXT_OR_NULL},
        id=_ID, name=_TEXT, price=_NUMBER, stock=_INTEGER, discount_pct=_NUMBER, created_at=_TIME, reviews=_list_of("Review"),
    ),
    "DiscountedProduct": _object(
        {"description": _TEXT_OR_NULL, "category_name": _TEXT_OR_NULL},
        id=_ID, name=_TEXT, price=_NUMBER, stock={"type": "integer", "minimum": 1}, discount_pct=_NUMBER, discounted_price=_NUMBER,
    ),
    "TopRatedProduct": _object(
        {"category": _TEXT_OR_NULL}, id=_ID, name=_TEXT, price=_NUMBER, avg_rating={"type": "number", "minimum": 1, "maximum": 5}, review_count=_ID
    ),
    "Review": _object({"comment": _TEXT_OR_NULL}, id=_ID, author=_TEXT, rating={"type": "integer", "minimum": 1, "maximum": 5}, created_at=_TIME),
    "Order": _object(
        {"product_name": _TEXT_OR_NULL}, id=_ID, product_id={"type": "integer", "nullable": True}, quantity={"type": "integer", "minimum": 1}, status=_TEXT, created_at=_TIME
    ),
    "Stats": _object(
        {"avg_rating": {"type": "number", "minimum": 1, "maximum": 5, "nullable": True}},
        total_products=_COUNT, total_categories=_COUNT, total_reviews=_COUNT, total_orders=_COUNT, out_of_stock=_COUNT, low_stock=_COUNT,
        categories={"type": "array", "items": _TEXT},
    ),
    "Error": _object(error={"type": "string", "minLength": 1}),
}

_ERROR = {"$ref": "Error"}
# what a GET of each path returns, by status; a plain-text body is marked by "text"
ROUTES = {
    "/healthz": {200: {"type": "string", "enum": ["ok"], "text": True}},
    "/api/categories": {200: _list_of("Category"), 500: _ERROR},
    "/api/products": {200: _list_of("Product"), 500: _ERROR},
    "/api/products/discounted": {200: _object(count=_COUNT, products=_list_of("DiscountedProduct")), 500: _ERROR},
    "/api/products/top-rated": {200: _object(count=_INTEGER, results=_list_of("TopRatedProduct")), 500: _ERROR},
    "/api/products/{id}": {200: {"$ref": "ProductDetail"}, 404: _ERROR, 500: _ERROR},
    "/api/products/{id}/reviews": {200: _list_of("Review"), 404: _ERROR, 500: _ERROR},
    "/api/orders": {200: _list_of("Order"), 500: _ERROR},
    "/api/stats": {200: {"$ref": "Stats"}, 500: _ERROR},
}

_NODE = (
    "type string, nullable boolean, minimum double, maximum double, minLength int, maxLength int, enum array<string>, format string, "
    "items int, members array<struct<name string, node int, required boolean>>"
)


class _Compiler:
    """Schema nodes in a list; a named schema is compiled once, so it may also refer to itself."""

    def __init__(self, schemas: dict[str, dict]) -> None:
        self.schemas, self.named, self.nodes = schemas, {}, []

    def add(self, schema: dict) -> int:
        name = schema.get("$ref", "").rsplit("/", 1)[-1]
        if name in self.named:
            return self.named[name]
        place = len(self.nodes)
        if name:
            self.named[name], schema = place, self.schemas[name]
        node = {k: v for k, v in schema.items() if k not in ("items", "properties", "required", "text")}
        self.nodes.append(node)
        if "items" in schema:
            node["items"] = self.add(schema["items"])
        required = schema.get("required", [])
        members = {**dict.fromkeys(required, {}), **schema.get("properties", {})}
        node["members"] = [{"name": m, "node": self.add(s), "required": m in required} for m, s in members.items()]
        return place

    def depth(self, node: int, above: tuple[int, ...] = ()) -> int:
        """Levels below and including a node."""
        if node in above:
            raise ValueError("a schema that contains itself has no bounded depth")
        here = self.nodes[node]
        below = [*([here["items"]] if "items" in here else []), *(m["node"] for m in here["members"])]
        return 1 + max((self.depth(n, (*above, node)) for n in below), default=0)


# RFC 3339; whether the day exists is checked apart
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]([01][0-9]|2[0-3]):[0-5][0-9]:([0-5][0-9]|60)(\.[0-9]+)?([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])$"


def _found(path: Column, keyword: Column, node: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), keyword.alias("keyword"), node.cast("int").alias("node"), value.alias("value"))


def _violation(keyword: str, broken: Column) -> Column:
    return F.when(F.coalesce(broken, F.lit(False)), F.lit(keyword))


def _step(rows: DataFrame, nodes: str) -> DataFrame:
    """Replace every value still to be checked by its violations and by the values below it."""
    rule = F.element_at(F.from_json(F.lit(nodes), f"array<struct<{_NODE}>>"), F.col("node") + 1)
    # exploding a one-element array keeps the optimizer from working the facts out once per use
    facts = F.struct(
        rule.alias("rule"), F.schema_of_variant("value").alias("schema"), F.try_variant_get("value", "$", "double").alias("number"),
        F.try_variant_get("value", "$", "string").alias("text"),
    )
    rows = rows.withColumn("fact", F.explode(F.array(F.when(F.col("keyword").isNull(), facts))))
    rule, schema, number, text = (F.col(f"fact.{c}") for c in ("rule", "schema", "number", "text"))

    # a whole number with a fraction, such as 5.0, arrives as a short decimal without decimal places
    whole = schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | schema.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$")
    numeric = whole | schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT")
    fits = (
        F.when(rule["type"].isNull(), True).when(schema == "VOID", F.coalesce(rule["nullable"], F.lit(False)))
        .when(rule["type"] == "integer", whole).when(rule["type"] == "number", numeric).when(rule["type"] == "string", schema == "STRING")
        .when(rule["type"] == "boolean", schema == "BOOLEAN").when(rule["type"] == "array", schema.startswith("ARRAY"))
        .otherwise(schema.startswith("OBJECT"))
    )
    fits = F.coalesce(fits, F.lit(False))
    date_time = text.rlike(_DATE_TIME) & F.substring(text, 1, 10).try_cast("date").isNotNull()
    is_text = schema == "STRING"
    broken = F.array(
        _violation("minimum", numeric & (number < rule["minimum"])), _violation("maximum", numeric & (number > rule["maximum"])),
        _violation("minLength", is_text & (F.length(text) < rule["minLength"])), _violation("maxLength", is_text & (F.length(text) > rule["maxLength"])),
        _violation("enum", is_text & ~F.array_contains(rule["enum"], text)), _violation("format", is_text & (rule["format"] == "date-time") & ~date_time),
    )
    broken = F.when(fits, F.filter(broken, lambda k: k.isNotNull())).otherwise(F.array(F.lit("type")))
    nothing, path = F.lit(None), F.col("path")
    violations = F.transform(broken, lambda k: _found(path, k, nothing, nothing.cast("variant")))

    items = F.transform(
        F.try_variant_get(F.when(schema.startswith("ARRAY") & rule["items"].isNotNull(), F.col("value")), "$", "array<variant>"),
        lambda v, i: _found(F.concat(path, F.lit("/"), i.cast("string")), nothing.cast("string"), rule["items"], v),
    )
    held = F.try_variant_get(F.when(schema.startswith("OBJECT"), F.col("value")), "$", "map<string,variant>")

    def member(m: Column) -> Column:
        there = F.map_contains_key(held, m["name"])
        at = F.concat(path, F.lit("/"), F.replace(F.replace(m["name"], F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")))
        return F.when(there, _found(at, nothing.cast("string"), m["node"], F.try_element_at(held, m["name"]))).when(
            m["required"], _found(at, F.lit("required"), nothing, nothing.cast("variant"))
        )

    members = F.filter(F.transform(F.when(held.isNotNull(), rule["members"]), member), lambda m: m.isNotNull())
    none = F.array().cast("array<struct<path:string,keyword:string,node:int,value:variant>>")
    below = F.when(fits, F.concat(F.coalesce(items, none), F.coalesce(members, none))).otherwise(none)
    kept = F.array(_found(path, F.col("keyword"), nothing, nothing.cast("variant")))
    next_rows = F.when(F.col("keyword").isNotNull(), kept).otherwise(F.concat(violations, below))
    return rows.select("response_id", F.explode(next_rows).alias("found")).select("response_id", "found.*")


def validate_responses(responses: DataFrame, routes: dict[str, dict[int, dict]] = ROUTES, schemas: dict[str, dict] = SCHEMAS) -> DataFrame:
    """``response_id, path, keyword``: each distinct violation in the body of a GET's answer.

    ``responses`` needs ``response_id, url, status, body``. The schema is the
    one of the url's path, up to any ``?``, and the status; literal paths go
    before templated ones, and a ``{name}`` stands for digits. Answers without
    a schema give no rows. ``path`` is a JSON pointer, empty for the body; for
    ``required`` it names the missing member. A missing body and broken JSON
    break ``type``. A value of the wrong type is not checked further; members
    that the schema does not name may hold anything.
    """
    compiler, starts = _Compiler(schemas), []
    for path, answers in sorted(routes.items(), key=lambda r: "{" in r[0]):
        pattern = "^" + re.sub(r"\\{.*?\\}", "[0-9]+", re.escape(path)) + "$"
        by_status = [(status, compiler.add(schema), bool(schema.get("text"))) for status, schema in answers.items()]
        starts.append((pattern, by_status))
    route = F.regexp_extract("url", r"^[^?]*", 0)

    def choice(index: int) -> Column:
        cases = []
        for pattern, by_status in starts:
            picked = reduce(lambda c, s: c.when(F.col("status") == s[0], F.lit(s[index])), by_status[1:], F.when(F.col("status") == by_status[0][0], F.lit(by_status[0][index])))
            cases.append((route.rlike(pattern), picked))
        return reduce(lambda c, case: c.when(*case), cases[1:], F.when(*cases[0]))

    known = responses.select("response_id", "body", choice(1).alias("node"), choice(2).alias("is_text")).filter("node is not null")
    value = F.when(F.col("is_text"), F.col("body").cast("variant")).otherwise(F.try_parse_json("body"))
    rows = known.select("response_id", F.lit("").alias("path"), F.lit(None).cast("string").alias("keyword"), "node", value.alias("value"))
    nodes = json.dumps(compiler.nodes)
    for _ in range(max(compiler.depth(node) for _, by_status in starts for _, node, _ in by_status)):
        rows = _step(rows, nodes)
    return rows.select("response_id", "path", "keyword").distinct()
