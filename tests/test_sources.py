"""Readers, JSON records, export, checkpoints and the constraint check."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
from vitrine.plans import catalog as jobs
from vitrine.sources import checkpoints, records
from vitrine.sources.schemas import CATALOG, PRODUCTS
from vitrine.sources.tables import CSV_NULL, read_catalog


def test_read_catalog_types(spark, sf0001):
    t = read_catalog(spark, sf0001)
    for name, schema in CATALOG.items():
        assert [(f.name, f.dataType) for f in t[name].schema.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_json_and_csv_readers_round_trip(spark, sf0001):
    t = read_catalog(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="run-")
    for name, df in t.items():
        # write instants with microseconds; the JSON writer's default keeps only milliseconds
        df.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{folder}/{name}.json")
        (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("nullValue", CSV_NULL).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{folder}/{name}.csv"))
    for fmt in ("json", "csv"):
        back = read_catalog(spark, folder, fmt)
        for name in CATALOG:
            assert Counter(back[name].collect()) == Counter(t[name].collect()), (fmt, name)


def test_json_records_keep_nulls_and_offsets(spark):
    ts = dt.datetime(2026, 1, 2, 3, 4, 5, 600000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, "a", None, 1, Decimal("9.99"), 5, None, ts)], PRODUCTS)
    rec = json.loads(records.to_json_records(df).first().record)
    assert rec["description"] is None and rec["discount_pct"] is None and rec["price"] == 9.99
    assert dt.datetime.fromisoformat(rec["created_at"]) == ts


def test_catalog_export(spark, sf0001):
    rows = jobs.catalog_export(spark, sf0001).collect()
    raw = {t: pq.read_table(os.path.join(sf0001, f"{t}.parquet")).to_pylist() for t in CATALOG}
    by = Counter(r.section for r in rows)
    products = {p["id"] for p in raw["products"]}
    reviews = {r["id"] for r in raw["reviews"] if r["product_id"] in products}
    assert by == {"products": len(raw["products"]), "categories": len(raw["categories"]),
                  "reviews": len(reviews), "total_orders": 1}
    for section in ("products", "categories", "reviews"):
        pos = sorted(r.position for r in rows if r.section == section)
        assert pos == list(range(1, len(pos) + 1))
    first = min((r for r in rows if r.section == "products"), key=lambda r: r.position)
    oldest = min((p for p in raw["products"] if p["created_at"] is not None), key=lambda p: (p["created_at"], p["id"]))
    assert first.id == oldest["id"]
    assert all("description" in json.loads(r.record) for r in rows if r.section == "products")


def test_checkpoint_laws(spark, sf0001):
    t = read_catalog(spark, sf0001)
    root = tempfile.mkdtemp(prefix="run-")
    assert checkpoints.save_checkpoint(spark, t, root, "Bad_Name") is None
    assert checkpoints.save_checkpoint(spark, t, root, "x" * 49) is None
    counts = checkpoints.save_checkpoint(spark, t, root, "before-load-1")
    assert counts == {name: df.count() for name, df in t.items()}
    os.makedirs(os.path.join(root, "half-done", "00000000000000000001-aaaa"))
    assert checkpoints.list_checkpoints(spark, root) == ["before-load-1"]
    store = checkpoints.CatalogStore(spark, tempfile.mkdtemp(prefix="run-"))
    store.commit({**t, "reviews": t["reviews"].limit(3)})
    assert checkpoints.restore_checkpoint(store, root, "half-done") is None
    assert store.current()["reviews"].count() == 3
    checkpoints.restore_checkpoint(store, root, "before-load-1")
    for name in CATALOG:
        assert Counter(store.current()[name].collect()) == Counter(t[name].collect())


def test_restore_job_counts(spark, sf0001):
    got = {r.table_name: r.row_count for r in jobs.checkpoint_restore(spark, sf0001).collect()}
    t = read_catalog(spark, sf0001)
    assert got == {name: df.count() for name, df in t.items()}


def test_load_check_matches_python(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = {t: pq.read_table(os.path.join(odd, f"{t}.parquet")).to_pylist() for t in CATALOG}
    want = set()
    not_null = {"categories": ["id", "name", "slug"], "products": ["id", "name", "price", "stock"],
                "reviews": ["id", "author", "rating"], "shop_orders": ["id", "quantity", "status"]}
    for t, rows in raw.items():
        ids = Counter(r["id"] for r in rows if r["id"] is not None)
        want |= {(t, i, "primary_key", "id") for i, n in ids.items() if n > 1}
        want |= {(t, r["id"], "not_null", c) for r in rows for c in not_null[t] if r[c] is None}
    slugs = Counter(r["slug"] for r in raw["categories"] if r["slug"] is not None)
    want |= {("categories", r["id"], "unique", "slug") for r in raw["categories"] if r["slug"] is not None and slugs[r["slug"]] > 1}
    cat_ids = {r["id"] for r in raw["categories"]}
    prod_ids = {r["id"] for r in raw["products"]}
    want |= {("products", r["id"], "foreign_key", "category_id") for r in raw["products"]
             if r["category_id"] is not None and r["category_id"] not in cat_ids}
    want |= {(t, r["id"], "foreign_key", "product_id") for t in ("reviews", "shop_orders") for r in raw[t]
             if r["product_id"] is not None and r["product_id"] not in prod_ids}
    want |= {("reviews", r["id"], "check", "rating") for r in raw["reviews"] if r["rating"] is not None and not 1 <= r["rating"] <= 5}
    got = [tuple(r) for r in jobs.catalog_load_check(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_checkpoint_names():
    from vitrine.sources.checkpoints import valid_name

    assert all(map(valid_name, ["a", "a-1", "x" * 48]))
    assert not any(map(valid_name, ["", "abc\n", "-a", "a-", "A", "x" * 49]))
