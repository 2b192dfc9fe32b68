"""Catalogue reports against their reference SQL, plus the golden cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.oracle import assert_same
from vitrine.operators import catalog
from vitrine.plans import catalog as jobs

ORACLES = {
    "list_categories": catalog.LIST_CATEGORIES_SQL,
    "list_products": catalog.LIST_PRODUCTS_SQL,
    "list_reviews": catalog.LIST_REVIEWS_SQL,
    "list_orders": catalog.LIST_ORDERS_SQL,
    "catalog_stats": catalog.CATALOG_STATS_SQL,
    "discounted_products": catalog.DISCOUNTED_PRODUCTS_SQL,
    "related_products": catalog.RELATED_PRODUCTS_SQL,
    "search_products": catalog.SEARCH_PRODUCTS_SQL,
    "top_rated": catalog.TOP_RATED_SQL,
    "product_cards": catalog.PRODUCT_CARDS_SQL,
    "product_cards_template": catalog.PRODUCT_CARDS_TEMPLATE_SQL,
    "category_report": catalog.CATEGORY_REPORT_SQL,
    "daily_orders_by_category": catalog.DAILY_ORDERS_BY_CATEGORY_SQL,
    "reviewer_activity": catalog.REVIEWER_ACTIVITY_SQL,
    "product_recommendations": catalog.PRODUCT_RECOMMENDATIONS_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, ORACLES[name])


def _catalog(spark, products=(), categories=(), reviews=(), orders=()):
    from vitrine.sources.schemas import CATEGORIES, PRODUCTS, REVIEWS, SHOP_ORDERS

    return (
        spark.createDataFrame(list(products), PRODUCTS),
        spark.createDataFrame(list(categories), CATEGORIES),
        spark.createDataFrame(list(reviews), REVIEWS),
        spark.createDataFrame(list(orders), SHOP_ORDERS),
    )


T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _p(pid, price="10.00", stock=5, disc="0", cat=1, created=T0):
    return (pid, f"p{pid}", None, cat, Decimal(price), stock, None if disc is None else Decimal(disc), created)


def test_half_cent_mean_rounds_up(spark):
    # 200 ratings of 4 and one of 5: mean 4.00497..., which must show as 4.00
    reviews = [(i, 1, "a", 4, None, T0) for i in range(200)] + [(999, 1, "b", 5, None, T0)]
    p, c, r, _ = _catalog(spark, [_p(1)], [(1, "Home", "home")], reviews)
    row = catalog.top_rated(p, c, r).collect()[0]
    assert row.avg_rating == Decimal("4.00") and row.review_count == 201


def test_exact_half_cent_rounds_away_from_zero(spark):
    # 801 / 200 = 4.005 exactly; floating point would give 4.00
    reviews = [(i, 1, "a", 4, None, T0) for i in range(199)] + [(999, 1, "b", 5, None, T0)]
    reviews = reviews[:199] + [(500, 1, "c", 5, None, T0)]
    p, c, r, _ = _catalog(spark, [_p(1)], [(1, "Home", "home")], reviews)
    row = catalog.top_rated(p, c, r).collect()[0]
    assert row.avg_rating == Decimal("4.01")


def test_top_rated_limit_capped(spark):
    reviews = [(i, i, "a", 3, None, T0) for i in range(1, 80)]
    p, c, r, _ = _catalog(spark, [_p(i) for i in range(1, 80)], [(1, "Home", "home")], reviews)
    assert catalog.top_rated(p, c, r, limit=500).count() == 50


def test_discount_prices_and_fallback(spark):
    p, c, _, _ = _catalog(spark, [_p(1, "199.99", disc="10"), _p(2, "2.01", disc="50"), _p(3, "20.00", disc="100"), _p(4, disc=None)], [(1, "Home", "home")])
    got = {r.id: r.discounted_price for r in catalog.discounted_products(p, c).collect()}
    assert got == {1: Decimal("179.99"), 2: Decimal("1.01"), 3: Decimal("20.00")}
    cards = {r.id: r.final_price for r in catalog.product_cards(p, c, _catalog(spark)[2]).collect()}
    assert cards[3] == Decimal("0.00")


def test_stock_bands_and_stats(spark):
    prods = [_p(i, stock=s) for i, s in enumerate([-1, 0, 1, 4, 5], start=1)]
    p, c, r, o = _catalog(spark, prods, [(1, "Home", "home")])
    row = catalog.catalog_stats(p, c, r, o).collect()[0]
    assert (row.out_of_stock, row.low_stock, row.avg_rating) == (1, 2, None)


def test_stars_half_up(spark):
    # mean 4.5 shows five stars; mean 4.49 (449 / 100) shows four
    r45 = [(1, 1, "a", 4, None, T0), (2, 1, "b", 5, None, T0)]
    r449 = [(10 + i, 2, "a", 4, None, T0) for i in range(51)] + [(100 + i, 2, "b", 5, None, T0) for i in range(49)]
    p, c, r, _ = _catalog(spark, [_p(1), _p(2)], [(1, "Home", "home")], r45 + r449)
    stars = {x.id: x.stars for x in catalog.product_cards(p, c, r).collect()}
    assert stars == {1: "★★★★★", 2: "★★★★☆"}


def test_related_products_null_category_and_anchor(spark):
    prods = [_p(1, cat=None), _p(2, cat=3, stock=0), _p(3, cat=3), _p(4, cat=3)]
    p, _, _, _ = _catalog(spark, prods)
    got = sorted((r.anchor_id, r.id) for r in catalog.related_products(p).collect())
    assert got == [(2, 3), (2, 4), (3, 4), (4, 3)]


def test_search_wildcards(spark):
    prods = [_p(1), _p(2)]
    prods[0] = (1, "Abc", None, 1, Decimal("1.00"), 1, None, T0)
    prods[1] = (2, "Axc def", None, None, Decimal("1.00"), 1, None, T0)
    p, c, _, _ = _catalog(spark, prods, [(1, "Home", "home")])
    assert [r.id for r in catalog.search_products(p, c, "a_c").collect()] == [1, 2]
    assert [r.id for r in catalog.search_products(p, c, " HOME ").collect()] == [1]
    with pytest.raises(ValueError):
        catalog.search_products(p, c, "  ")


def test_product_details_order_and_empty(spark):
    later = T0 + dt.timedelta(days=1)
    reviews = [(1, 1, "a", 3, None, T0), (2, 1, "b", 4, "x", later), (3, 1, "c", 5, None, None), (2, 1, "b", 4, "x", later)]
    p, c, r, _ = _catalog(spark, [_p(1), _p(2)], [(1, "Home", "home")], reviews)
    rows = {x.id: x for x in catalog.product_details(p, c, r).collect()}
    assert rows[1].review_ids == [3, 2, 1]
    assert rows[2].review_ids == [] and rows[2].review_authors == []


def test_list_reviews_positions_match_window(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = jobs.list_reviews(spark, sf001)
    w = Window.partitionBy("product_id").orderBy(F.col("created_at").desc_nulls_first(), "id")
    check = df.withColumn("expected", F.row_number().over(w)).filter("expected != position")
    assert check.count() == 0


def test_category_sections_utf16_order(spark):
    # U+FF5E sorts after U+1F600 in UTF-16 code units but before it by code point
    cats = [(1, "～", "a"), (2, "\U0001f600", "b"), (3, "", "c")]
    prods = [_p(1, cat=1), _p(2, cat=2), _p(3, cat=3), _p(4, cat=None, created=None)]
    p, c, _, _ = _catalog(spark, prods, cats)
    got = [(r.label, r.position, r.product_ids) for r in catalog.category_sections(p, c).orderBy("position").collect()]
    assert got == [("Uncategorised", 1, [4, 3]), ("\U0001f600", 2, [2]), ("～", 3, [1])]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from collections import Counter

    def run():
        return Counter(tuple(r) for r in jobs.list_reviews(spark, sf001).collect()), Counter(
            tuple(r) for r in jobs.related_products(spark, sf001).collect())

    base = run()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert run() == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_lookups_by_id(spark):
    later = T0 + dt.timedelta(days=1)
    prods = [_p(1, cat=3), _p(2, cat=3, created=later), _p(3, cat=3)]
    reviews = [(1, 1, "a", 3, None, T0), (2, 2, "b", 4, None, T0)]
    p, c, r, _ = _catalog(spark, prods, [(3, "Home", "home")], reviews)
    ids = spark.createDataFrame([(1,), (3,), (99,)], "id bigint")
    assert sorted(x.id for x in catalog.product_details(p, c, r, ids=ids).collect()) == [1, 3]
    assert [x.id for x in catalog.list_reviews(p, r, ids=ids).collect()] == [1]
    got = sorted((x.anchor_id, x.position, x.id) for x in catalog.related_products(p, ids=ids).collect())
    assert got == [(1, 1, 2), (1, 2, 3), (3, 1, 2), (3, 2, 1)]
    assert {x.id: x.code for x in catalog.lookup_status(ids, p).collect()} == {1: 200, 3: 200, 99: 404}


def test_distinct_reviewers_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F

    from vitrine.sources.tables import read_catalog

    t = read_catalog(spark, sf001)
    rv = t["reviews"].dropDuplicates(["id"])
    pc = t["products"].select(F.col("id").alias("_pid"), "category_id")
    exact = rv.join(pc, rv["product_id"] == pc["_pid"], "left").groupBy("category_id").agg(
        F.count_distinct("author").alias("exact"), F.count(F.lit(1)).alias("n"))
    approx = jobs.distinct_reviewers_approx(spark, sf001)
    exact = exact.withColumnRenamed("category_id", "_cat")
    got = approx.join(exact, approx["category_id"].eqNullSafe(exact["_cat"]), "full")
    rows = got.collect()
    assert rows and all(r.n is not None and r.reviews is not None for r in rows)
    for r in rows:
        assert r.reviews == r.n and abs(r.approx_authors - r.exact) <= 0.05 * r.exact


def test_recommendations_count_people_once(spark):
    # made-up reviewers: x rates product 1 twice, anonymous visitors are nobody, product 3 is out of stock
    rated = [("x", 1), ("x", 1), ("x", 2), ("x", 3), ("y", 1), ("y", 4), ("z", 1), ("z", 4), (" Anonymous ", 1), (" Anonymous ", 5), ("w", 9), ("w", None)]
    reviews = [(i, pid, author, 4, None, T0) for i, (author, pid) in enumerate(rated)]
    p, _, r, _ = _catalog(spark, [_p(1), _p(2), _p(3, stock=0), _p(4), _p(5)], reviews=reviews)
    got = sorted(tuple(row) for row in catalog.product_recommendations(r, p).collect())
    assert got == [(1, 1, 4, 2), (1, 2, 2, 1), (2, 1, 1, 1), (3, 1, 1, 1), (3, 2, 2, 1), (4, 1, 1, 2)]
    assert catalog.product_recommendations(r.limit(0), p).count() == 0
