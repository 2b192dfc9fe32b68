"""Catalogue reports: listings, details, statistics, search and display fields.

Every operator takes the catalogue tables as DataFrames and returns a lazy
DataFrame. Reviews may hold repeated copies of a row; they are reduced to one
row per id before anything is counted. Sorts always end with ``id`` so the
order is total, and DESC places nulls first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import numbers, ordering
from vitrine.functions.ordering import global_top, positions
from vitrine.functions.text import like_escape_literal, py_strip
from vitrine.sources.tables import distinct_by_id

UNCATEGORISED = "Uncategorised"
TEMPLATE_UNCATEGORISED = "Non classé"


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per product_id: ``review_count`` (distinct ids) and ``rating_sum``.

    One shuffle on the review id to drop copies, then a partial aggregate per
    product, so a product holding a tenth of the reviews is summed map-side.
    """
    # copies of a review are identical, so filtering before dropping them is equivalent
    # and lets the filter reach the scan
    return (
        distinct_by_id(reviews.select("id", "product_id", "rating").filter(F.col("product_id").isNotNull()))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("rating_sum"))
    )


def _category_names(categories: DataFrame, alias: str = "category_name") -> DataFrame:
    return categories.select(F.col("id").alias("_cat_id"), F.col("name").alias(alias))


def _with_category(products: DataFrame, categories: DataFrame, alias: str = "category_name") -> DataFrame:
    cats = _category_names(categories, alias)
    # categories ids are unique (primary key), so the left join keeps one row per product
    return products.join(cats, products["category_id"] == cats["_cat_id"], "left").drop("_cat_id")


def list_categories(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Every category with its product count, ranked by name then id."""
    counts = (
        products.filter(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    joined = categories.join(counts, categories["id"] == counts["category_id"], "left")
    out = joined.select(
        categories["id"], categories["name"], categories["slug"],
        F.coalesce(counts["product_count"], F.lit(0)).cast("long").alias("product_count"),
    )
    # the category table is small and does not grow with the catalogue, so one ordered window is enough
    w = Window.orderBy(F.col("name").asc(), F.col("id").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def list_products(products: DataFrame, categories: DataFrame, reviews: DataFrame, limit: int = 50) -> DataFrame:
    """The newest ``limit`` products with category name, review count and mean rating.

    The limit is taken first; only the reviews of those products are read
    into the aggregate (a semi join against at most ``limit`` ids).
    """
    order = [F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    top = global_top(products, order, limit)
    wanted = top.select(F.col("id").alias("product_id"))
    stats = review_stats(reviews.join(wanted, "product_id", "left_semi"))
    joined = _with_category(top, categories).join(stats, top["id"] == stats["product_id"], "left")
    count = F.coalesce(F.col("review_count"), F.lit(0)).cast("long")
    return joined.select(
        F.col("rank").cast("int"), "id", "name", "description", "price", "stock",
        F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)")).alias("discount_pct"),
        "created_at", "category_name",
        numbers.nonzero_or_null(numbers.mean_half_away_2dp(F.col("rating_sum"), count)).alias("avg_rating"),
        count.alias("review_count"),
    )


_REVIEW_FIELDS = ["id", "author", "rating", "comment", "created_at"]


def restrict_ids(df: DataFrame, ids: DataFrame | None, col: str) -> DataFrame:
    """Keep the rows whose ``col`` is among ``ids`` (a one-column DataFrame of ids); all when None."""
    if ids is None:
        return df
    wanted = ids.select(F.col(ids.columns[0]).alias(col)).distinct()
    return df.join(wanted, col, "left_semi")


def lookup_status(ids: DataFrame, products: DataFrame) -> DataFrame:
    """Per requested id: 200 when the product exists, else 404 (the single-item endpoints' answer).

    Tells an unknown product apart from a known one that simply has no
    reviews or related products.
    """
    wanted = ids.select(F.col(ids.columns[0]).alias("id")).distinct()
    known = products.select("id").distinct().withColumn("_known", F.lit(True))
    return wanted.join(known, "id", "left").select(
        "id", F.when(F.col("_known").isNotNull(), 200).otherwise(404).cast("int").alias("code")
    )


def product_details(
    products: DataFrame, categories: DataFrame, reviews: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Each product with its category name and all its reviews, newest first.

    Reviews are gathered into one sorted array of structs per product and
    split into parallel arrays. The sort key puts a null time first, then
    newer times, then smaller ids. ``ids`` restricts the result to some products.
    """
    products = restrict_ids(products, ids, "id")
    rv = restrict_ids(distinct_by_id(reviews.filter(F.col("product_id").isNotNull())), ids, "product_id")
    key = F.when(F.col("created_at").isNull(), F.lit(None)).otherwise(-F.unix_micros("created_at"))
    gathered = rv.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct(key.alias("k"), *[F.col(c) for c in _REVIEW_FIELDS]))).alias("rv")
    )
    base = _with_category(products, categories)
    joined = base.join(gathered, base["id"] == gathered["product_id"], "left")
    arrays = {
        "review_ids": ("id", "bigint"),
        "review_authors": ("author", "string"),
        "review_ratings": ("rating", "int"),
        "review_comments": ("comment", "string"),
        "review_created_at": ("created_at", "timestamp"),
    }
    cols = [
        base["id"], "name", "description", "price", "stock",
        F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)")).alias("discount_pct"),
        base["created_at"], "category_name",
    ]
    for out, (field, typ) in arrays.items():
        cols.append(F.coalesce(F.transform("rv", _getter(field)), F.expr(f"cast(array() as array<{typ}>)")).alias(out))
    return joined.select(*cols)


def _getter(field: str):
    return lambda r: r[field]


def list_reviews(products: DataFrame, reviews: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """All reviews of known products with their place among the product's reviews.

    Positions use numbering by ranges (see ``ordering.positions``) so a hot
    product is numbered by many tasks. ``ids`` restricts the result to some
    products; ``lookup_status`` tells which of them are unknown.
    """
    products = restrict_ids(products, ids, "id")
    rv = distinct_by_id(reviews.filter(F.col("product_id").isNotNull()))
    known = rv.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    ranked = positions(known, [F.col("created_at").desc_nulls_first(), F.col("id").asc()], partition_by=["product_id"])
    return ranked.select("product_id", "id", "author", "rating", "comment", "created_at", "position")


def list_orders(orders: DataFrame, products: DataFrame, limit: int = 50) -> DataFrame:
    """The newest ``limit`` orders with the ordered product's name."""
    order = [F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    top = global_top(orders, order, limit)
    names = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"))
    joined = top.join(names, top["product_id"] == names["_pid"], "left")
    return joined.select(F.col("rank").cast("int"), "id", "product_id", "product_name", "quantity", "status", "created_at")


def catalog_stats(products: DataFrame, categories: DataFrame, reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row of totals. Each table is scanned once; the one-row results are joined."""
    p = distinct_by_id(products.select("id", "stock")).agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("stock") == 0).alias("out_of_stock"),
        F.count_if(F.col("stock").between(1, 4)).alias("low_stock"),
    )
    c = categories.agg(
        F.count_distinct("id").alias("total_categories"),
        F.sort_array(F.collect_set("name")).alias("categories"),
    )
    r = distinct_by_id(reviews.select("id", "rating")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"),
    )
    o = orders.agg(F.count_distinct("id").alias("total_orders"))
    one = p.crossJoin(c).crossJoin(r).crossJoin(o)
    return one.select(
        "total_products", "total_categories", F.col("_n").alias("total_reviews"), "total_orders",
        "out_of_stock", "low_stock",
        numbers.nonzero_or_null(numbers.mean_half_away_2dp(F.col("_s"), F.col("_n"))).alias("avg_rating"),
        "categories",
    )


def in_stock_discounts(products: DataFrame, min_discount: float = 0) -> DataFrame:
    """Products in stock with a discount of at least ``min_discount`` percent."""
    return products.filter(
        F.col("discount_pct").isNotNull()
        & (F.col("discount_pct") >= F.lit(min_discount).cast("decimal(7,2)"))
        & (F.col("stock") > 0)
    )


def discounted_products(products: DataFrame, categories: DataFrame, min_discount: float = 0) -> DataFrame:
    """In-stock products discounted by at least ``min_discount`` percent, largest first."""
    out = _with_category(in_stock_discounts(products, min_discount), categories).withColumn(
        "discounted_price", numbers.discounted_price_or_list(F.col("price"), F.col("discount_pct"))
    )
    ranked = positions(out, [F.col("discount_pct").desc(), F.col("id").asc()], name="rank")
    return ranked.select(
        "rank", "id", "name", "description", "price", "stock", "discount_pct", "discounted_price", "category_name"
    )


def related_products(products: DataFrame, k: int = 5, ids: DataFrame | None = None) -> DataFrame:
    """For every anchor product, the ``k`` newest other in-stock products of its category.

    Avoids the quadratic self join: keep the ``k + 1`` best candidates per
    category (a group-limited window that also trims before the shuffle) in
    one array, join it to the anchors of that category, drop the anchor itself
    and keep ``k``.
    ``ids`` restricts the anchors.
    """
    order = [F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    cands = products.filter(F.col("category_id").isNotNull() & (F.col("stock") > 0))
    best = ordering.top_positions(cands, order, k + 1, partition_by=["category_id"], name="_cand_pos")
    fields = F.struct(
        F.col("_cand_pos"), F.col("id").alias("cid"), F.col("name").alias("cname"), F.col("price").alias("cprice"),
        F.col("stock").alias("cstock"), F.col("discount_pct").alias("cdisc"),
    )
    best = best.groupBy(F.col("category_id").alias("_cat")).agg(F.array_sort(F.collect_list(fields)).alias("best"))
    anchors = restrict_ids(products, ids, "id").filter(F.col("category_id").isNotNull()).select(
        F.col("id").alias("anchor_id"), "category_id"
    )
    others = F.slice(F.filter("best", lambda c: c["cid"] != F.col("anchor_id")), 1, k)
    kept = anchors.join(best, anchors["category_id"] == best["_cat"]).select("anchor_id", F.posexplode(others).alias("_at", "c"))
    return kept.select("anchor_id", (F.col("_at") + 1).alias("position"), "c.*").select(
        "anchor_id", F.col("position").cast("int"), F.col("cid").alias("id"), F.col("cname").alias("name"),
        F.col("cprice").alias("price"), F.col("cstock").alias("stock"),
        F.coalesce(F.col("cdisc"), F.lit(0).cast("decimal(5,2)")).alias("discount_pct"),
        numbers.discounted_price_or_list(F.col("cprice"), F.col("cdisc")).alias("discounted_price"),
    )


def search_products(products: DataFrame, categories: DataFrame, q: str, limit: int = 50) -> DataFrame:
    """Products whose name or category name contains the trimmed term, case ignored.

    ``%`` and ``_`` in the term keep their LIKE meaning. Raises on a blank term,
    as the endpoint answers 400.
    """
    term = q.strip() if q is not None else ""
    if not term:
        raise ValueError("q is required")
    pattern = "%" + like_escape_literal(term) + "%"
    joined = _with_category(products, categories, "category")
    matched = joined.filter(F.col("name").ilike(pattern) | F.col("category").ilike(pattern))
    top = global_top(matched, [F.col("name").asc(), F.col("id").asc()], limit)
    return top.select(F.col("rank").cast("int"), "id", "name", "price", "category", "stock")


def top_rated(products: DataFrame, categories: DataFrame, reviews: DataFrame, limit: int = 10) -> DataFrame:
    """Reviewed products by rounded mean rating, then review count, both descending.

    The limit is capped at 50. Ratings are aggregated per product before the
    join, so the join sees one row per reviewed product.
    """
    limit = max(0, min(int(limit), 50))
    stats = review_stats(reviews).withColumn(
        "avg_rating", numbers.mean_half_away_2dp(F.col("rating_sum"), F.col("review_count"))
    )
    known = stats.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    order = [F.col("avg_rating").desc_nulls_first(), F.col("review_count").desc(), F.col("product_id").asc()]
    # names are fetched for the few products at the top only
    top = global_top(known, order, limit)
    top = _with_category(top.join(products, top["product_id"] == products["id"]), categories, "category")
    return top.orderBy("rank").select(
        F.col("rank").cast("int"), "id", "name", "price", "category", "avg_rating",
        F.col("review_count").cast("long"),
    )


def _label(name_col, fallback: str):
    return F.when(name_col.isNotNull() & (name_col != ""), name_col).otherwise(F.lit(fallback))


def product_cards(products: DataFrame, categories: DataFrame, reviews: DataFrame) -> DataFrame:
    """Display fields of each product card on the catalogue page.

    Final price is exact (100% off shows 0.00); the badge rounds the discount;
    stars come from the mean rating rounded half up and capped at five.
    """
    stats = review_stats(reviews)
    base = _with_category(products, categories).join(stats, products["id"] == stats["product_id"], "left")
    d = F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)"))
    badge_n = F.round(d, 0).cast("long")
    total = F.col("rating_sum").cast("long")
    n = F.col("review_count").cast("long")
    # round(total / n) half up, on integers: floor((2 * total + n) / (2 * n)) for total >= 0
    stars_n = F.least(F.call_function("div", total * 2 + n, n * 2), F.lit(5))
    has_avg = n.isNotNull() & (n > 0) & (total != 0)
    stars = F.when(
        has_avg,
        F.concat(F.repeat(F.lit("★"), stars_n.cast("int")), F.repeat(F.lit("☆"), (F.lit(5) - stars_n).cast("int"))),
    )
    return base.select(
        products["id"],
        numbers.discounted_price(F.col("price"), d).alias("final_price"),
        F.when(d != 0, F.concat(F.lit("-"), badge_n.cast("string"), F.lit("%"))).alias("discount_badge"),
        stars.alias("stars"),
        F.when(F.col("stock") == 0, "out").when(F.col("stock") < 5, "low").otherwise("ok").alias("stock_band"),
        _label(F.col("category_name"), UNCATEGORISED).alias("category_label"),
    )


def product_cards_template(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Display fields of the server-rendered card: truncated badge, high-discount flag, 0/10 stock bands."""
    base = _with_category(products, categories)
    d = F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)"))
    return base.select(
        "id",
        numbers.discounted_price(F.col("price"), d).alias("final_price"),
        F.when(d != 0, F.concat(F.lit("-"), d.cast("long").cast("string"), F.lit("%"))).alias("discount_badge"),
        F.when(d != 0, d >= 30).alias("high_discount"),
        F.when(F.col("stock") > 10, "ok").when(F.col("stock") > 0, "low").otherwise("out").alias("stock_band"),
        _label(F.col("category_name"), TEMPLATE_UNCATEGORISED).alias("category_label"),
    )


def category_sections(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The catalogue page grouped into one section per category label.

    Each section lists its product ids newest first (null time first, then
    id); sections are numbered by label in UTF-16 code-unit order.
    """
    base = _with_category(products, categories).withColumn("label", _label(F.col("category_name"), UNCATEGORISED))
    key = F.when(F.col("created_at").isNull(), F.lit(None)).otherwise(-F.unix_micros("created_at"))
    sections = base.groupBy("label").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sort_array(F.collect_list(F.struct(key.alias("k"), F.col("id")))).alias("_items"),
    )
    w = Window.orderBy(ordering.utf16_key(F.col("label")))
    # one row per distinct label: bounded by the category table, so the global window is small
    return sections.select(
        "label",
        F.row_number().over(w).cast("int").alias("position"),
        F.col("product_count").cast("long"),
        F.transform("_items", lambda x: x["id"]).alias("product_ids"),
    )


def category_report(categories: DataFrame, products: DataFrame, reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per category: assortment, stock, reviews and ordered quantity.

    Reviews and orders are first reduced to one row per product, then joined
    to products and summed per category; no join sees raw review rows.
    """
    rstats = review_stats(reviews)
    ostats = (
        orders.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("quantity").alias("qty"))
    )
    p = distinct_by_id(products.select("id", "category_id", "stock")).filter(F.col("category_id").isNotNull())
    per_product = (
        p.join(rstats, p["id"] == rstats["product_id"], "left").drop("product_id")
        .join(ostats, p["id"] == ostats["product_id"], "left").drop("product_id")
    )
    per_cat = per_product.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.count_if(F.col("stock") > 0).alias("in_stock_count"),
        F.sum("stock").alias("stock_units"),
        F.sum("review_count").alias("review_count"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("order_count").alias("order_count"),
        F.sum("qty").alias("ordered_quantity"),
    )
    cats = categories.select(F.col("id").alias("category_id"), "name")
    joined = cats.join(per_cat, "category_id", "left")
    zero = F.lit(0).cast("long")
    rc = F.coalesce(F.col("review_count"), zero)
    return joined.select(
        "category_id", "name",
        F.coalesce(F.col("product_count"), zero).alias("product_count"),
        F.coalesce(F.col("in_stock_count"), zero).alias("in_stock_count"),
        F.coalesce(F.col("stock_units").cast("long"), zero).alias("stock_units"),
        rc.alias("review_count"),
        numbers.mean_half_away_2dp(F.col("rating_sum"), rc).alias("avg_rating"),
        F.coalesce(F.col("order_count"), zero).alias("order_count"),
        F.coalesce(F.col("ordered_quantity").cast("long"), zero).alias("ordered_quantity"),
    )


def daily_orders_by_category(orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders, units and cancellations per UTC day and category of the ordered product."""
    from vitrine.functions.timeutil import utc_day

    cancelled = F.lower(py_strip(F.col("status"))) == "cancelled"
    # one row per product and day before the join, so that a hot product is no hot key there
    o = orders.filter(F.col("created_at").isNotNull()).groupBy(utc_day(F.col("created_at")).alias("day"), "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"), F.count_if(cancelled).alias("cancelled")
    )
    pc = products.select(F.col("id").alias("_pid"), F.col("category_id"))
    daily = o.join(pc, o["product_id"] == pc["_pid"], "left").groupBy("day", "category_id").agg(
        *(F.sum(c).cast("long").alias(c) for c in ("orders", "units", "cancelled"))
    )
    names = categories.select(F.col("id").alias("_cid"), F.col("name").alias("category_name"))
    out = daily.join(names, daily["category_id"] == names["_cid"], "left")
    return out.select("day", "category_id", "category_name", "orders", "units", "cancelled")


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per author (exact text): reviews, products rated, mean rating and active period."""
    rv = distinct_by_id(reviews.filter(F.col("author").isNotNull()))
    agg = rv.groupBy("author").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("product_id").alias("products"),
        F.sum("rating").alias("_s"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return agg.select(
        "author", "reviews", "products",
        numbers.mean_half_away_2dp(F.col("_s"), F.col("reviews")).alias("avg_rating"),
        "first_at", "last_at",
    )


def product_recommendations(reviews: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For every product, up to ``k`` others in stock that most of the same people reviewed.

    A reviewer is an exact author name; ``anonymous`` in any spelling is nobody.
    Most people review a single product and are set aside before products are
    paired, so the pairs grow with what the others reviewed: for one person,
    with the square of the products they rated.
    """
    named = reviews.filter(F.col("author").isNotNull() & ~F.col("author").rlike(r"(?i)^\s*anonymous\s*$"))
    rated = named.select("author", "product_id").distinct().join(products.select(F.col("id").alias("product_id"), "stock"), "product_id")
    several = rated.withColumn("_rated", F.count(F.lit(1)).over(Window.partitionBy("author"))).filter("_rated > 1")
    others = several.filter("stock > 0").select("author", F.col("product_id").alias("recommended_id"))
    pairs = several.select("author", "product_id").join(others, "author").filter("product_id <> recommended_id")
    shared = pairs.groupBy("product_id", "recommended_id").agg(F.count(F.lit(1)).alias("shared_reviewers"))
    order = [F.col("shared_reviewers").desc(), F.col("recommended_id").asc()]
    best = ordering.top_positions(shared, order, k, partition_by=["product_id"], name="rank")
    return best.select("product_id", "rank", "recommended_id", "shared_reviewers")


def distinct_reviewers_approx(reviews: DataFrame, products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct authors per category (HyperLogLog++), exact review counts.

    The sketch is merged from per-task partials, so one large category costs
    one small sketch per task rather than a shuffle of its authors. The
    default relative standard deviation of 1% keeps a 5% error bound five
    standard deviations away.
    """
    rv = distinct_by_id(reviews.select("id", "product_id", "author"))
    pc = products.select(F.col("id").alias("_pid"), "category_id")
    joined = rv.join(pc, rv["product_id"] == pc["_pid"], "left")
    return joined.groupBy("category_id").agg(
        F.approx_count_distinct("author", rsd).cast("double").alias("approx_authors"),
        F.count(F.lit(1)).alias("reviews"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, written in the plain form
# the service uses: aggregate after joining, one statement per report. Tests
# compare each operator with it.

_DISTINCT_REVIEWS = "(SELECT DISTINCT * FROM reviews)"
_MEAN_2DP = "CAST(((200 * {s} + {n}) // (2 * {n})) / 100.0 AS DECIMAL(10,2))"

LIST_CATEGORIES_SQL = """
SELECT c.id, c.name, c.slug, COUNT(p.id) AS product_count,
       ROW_NUMBER() OVER (ORDER BY c.name, c.id) AS rank
FROM categories c LEFT JOIN products p ON p.category_id = c.id
GROUP BY c.id, c.name, c.slug
"""

LIST_PRODUCTS_SQL = f"""
WITH top AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS rank FROM products
), r AS (SELECT product_id, COUNT(*) AS n, SUM(rating) AS s FROM {_DISTINCT_REVIEWS} GROUP BY product_id)
SELECT t.rank, t.id, t.name, t.description, t.price, t.stock, COALESCE(t.discount_pct, 0) AS discount_pct,
       t.created_at, c.name AS category_name,
       CASE WHEN COALESCE(r.n, 0) = 0 OR r.s = 0 THEN NULL ELSE {_MEAN_2DP.format(s='r.s', n='r.n')} END AS avg_rating,
       COALESCE(r.n, 0) AS review_count
FROM top t LEFT JOIN categories c ON c.id = t.category_id LEFT JOIN r ON r.product_id = t.id
WHERE t.rank <= 50
"""

LIST_REVIEWS_SQL = f"""
SELECT r.product_id, r.id, r.author, r.rating, r.comment, r.created_at,
       ROW_NUMBER() OVER (PARTITION BY r.product_id ORDER BY r.created_at DESC NULLS FIRST, r.id) AS position
FROM {_DISTINCT_REVIEWS} r WHERE r.product_id IN (SELECT id FROM products)
"""

LIST_ORDERS_SQL = """
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY o.created_at DESC NULLS FIRST, o.id) AS rank, o.id, o.product_id,
         p.name AS product_name, o.quantity, o.status, o.created_at
  FROM shop_orders o LEFT JOIN products p ON p.id = o.product_id
) WHERE rank <= 50
"""

CATALOG_STATS_SQL = f"""
SELECT (SELECT COUNT(DISTINCT id) FROM products) AS total_products,
       (SELECT COUNT(DISTINCT id) FROM categories) AS total_categories,
       (SELECT COUNT(DISTINCT id) FROM reviews) AS total_reviews,
       (SELECT COUNT(DISTINCT id) FROM shop_orders) AS total_orders,
       (SELECT COUNT(*) FROM products WHERE stock = 0) AS out_of_stock,
       (SELECT COUNT(*) FROM products WHERE stock BETWEEN 1 AND 4) AS low_stock,
       (SELECT CASE WHEN COUNT(*) = 0 OR SUM(rating) = 0 THEN NULL ELSE {_MEAN_2DP.format(s='SUM(rating)', n='COUNT(*)')} END
          FROM {_DISTINCT_REVIEWS}) AS avg_rating,
       (SELECT list(DISTINCT name ORDER BY name) FROM categories) AS categories
"""

DISCOUNTED_PRODUCTS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY p.discount_pct DESC, p.id) AS rank, p.id, p.name, p.description, p.price,
       p.stock, p.discount_pct,
       CASE WHEN ROUND(p.price * (100 - p.discount_pct) * 0.01, 2) = 0 THEN p.price
            ELSE CAST(ROUND(p.price * (100 - p.discount_pct) * 0.01, 2) AS DECIMAL(10,2)) END AS discounted_price,
       c.name AS category_name
FROM products p LEFT JOIN categories c ON c.id = p.category_id
WHERE p.discount_pct >= 0 AND p.stock > 0
"""

RELATED_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT a.id AS anchor_id,
         ROW_NUMBER() OVER (PARTITION BY a.id ORDER BY c.created_at DESC NULLS FIRST, c.id) AS position,
         c.id, c.name, c.price, c.stock, COALESCE(c.discount_pct, 0) AS discount_pct,
         CASE WHEN c.discount_pct IS NULL OR ROUND(c.price * (100 - c.discount_pct) * 0.01, 2) = 0 THEN c.price
              ELSE CAST(ROUND(c.price * (100 - c.discount_pct) * 0.01, 2) AS DECIMAL(10,2)) END AS discounted_price
  FROM products a JOIN products c ON c.category_id = a.category_id AND c.id <> a.id AND c.stock > 0
) WHERE position <= 5
"""

SEARCH_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY p.name, p.id) AS rank, p.id, p.name, p.price, c.name AS category, p.stock
  FROM products p LEFT JOIN categories c ON c.id = p.category_id
  WHERE p.name ILIKE '%' || trim(' Lamp ') || '%' OR c.name ILIKE '%' || trim(' Lamp ') || '%'
) WHERE rank <= 50
"""

TOP_RATED_SQL = f"""
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY avg_rating DESC, review_count DESC, id) AS rank, *
  FROM (
    SELECT p.id, p.name, p.price, c.name AS category,
           {_MEAN_2DP.format(s='SUM(r.rating)', n='COUNT(r.id)')} AS avg_rating, COUNT(r.id) AS review_count
    FROM products p LEFT JOIN categories c ON c.id = p.category_id JOIN {_DISTINCT_REVIEWS} r ON r.product_id = p.id
    GROUP BY p.id, p.name, p.price, c.name
  )
) WHERE rank <= 10
"""

PRODUCT_CARDS_TEMPLATE_SQL = """
SELECT p.id,
       CAST(ROUND(p.price * (100 - COALESCE(p.discount_pct, 0)) * 0.01, 2) AS DECIMAL(10,2)) AS final_price,
       CASE WHEN COALESCE(p.discount_pct, 0) = 0 THEN NULL ELSE '-' || CAST(TRUNC(p.discount_pct) AS BIGINT) || '%' END AS discount_badge,
       CASE WHEN COALESCE(p.discount_pct, 0) = 0 THEN NULL ELSE p.discount_pct >= 30 END AS high_discount,
       CASE WHEN p.stock > 10 THEN 'ok' WHEN p.stock > 0 THEN 'low' ELSE 'out' END AS stock_band,
       CASE WHEN c.name IS NOT NULL AND c.name <> '' THEN c.name ELSE 'Non classé' END AS category_label
FROM products p LEFT JOIN categories c ON c.id = p.category_id
"""

PRODUCT_CARDS_SQL = f"""
WITH r AS (SELECT product_id, COUNT(*) AS n, SUM(rating) AS s FROM {_DISTINCT_REVIEWS} GROUP BY product_id)
SELECT p.id,
       CAST(ROUND(p.price * (100 - COALESCE(p.discount_pct, 0)) * 0.01, 2) AS DECIMAL(10,2)) AS final_price,
       CASE WHEN COALESCE(p.discount_pct, 0) = 0 THEN NULL ELSE '-' || CAST(ROUND(p.discount_pct, 0) AS BIGINT) || '%' END AS discount_badge,
       CASE WHEN r.n IS NULL OR r.s = 0 THEN NULL
            ELSE repeat('★', CAST(LEAST((2 * r.s + r.n) // (2 * r.n), 5) AS INTEGER))
              || repeat('☆', CAST(5 - LEAST((2 * r.s + r.n) // (2 * r.n), 5) AS INTEGER)) END AS stars,
       CASE WHEN p.stock = 0 THEN 'out' WHEN p.stock < 5 THEN 'low' ELSE 'ok' END AS stock_band,
       CASE WHEN c.name IS NOT NULL AND c.name <> '' THEN c.name ELSE 'Uncategorised' END AS category_label
FROM products p LEFT JOIN categories c ON c.id = p.category_id LEFT JOIN r ON r.product_id = p.id
"""

CATEGORY_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT id, category_id, stock FROM products),
r AS (SELECT product_id, COUNT(*) AS n, SUM(rating) AS s FROM {_DISTINCT_REVIEWS} GROUP BY product_id),
o AS (SELECT product_id, COUNT(*) AS n, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY product_id)
SELECT c.id AS category_id, c.name, COUNT(p.id) AS product_count, COUNT(p.id) FILTER (WHERE p.stock > 0) AS in_stock_count,
       COALESCE(SUM(p.stock), 0) AS stock_units, COALESCE(SUM(r.n), 0) AS review_count,
       CASE WHEN COALESCE(SUM(r.n), 0) = 0 THEN NULL ELSE {_MEAN_2DP.format(s='SUM(r.s)', n='SUM(r.n)')} END AS avg_rating,
       COALESCE(SUM(o.n), 0) AS order_count, COALESCE(SUM(o.q), 0) AS ordered_quantity
FROM categories c LEFT JOIN p ON p.category_id = c.id LEFT JOIN r ON r.product_id = p.id LEFT JOIN o ON o.product_id = p.id
GROUP BY c.id, c.name
"""

DAILY_ORDERS_BY_CATEGORY_SQL = """
SELECT CAST(timezone('UTC', o.created_at) AS DATE) AS day, p.category_id, c.name AS category_name,
       COUNT(DISTINCT o.id) AS orders, SUM(o.quantity) AS units,
       COUNT(*) FILTER (WHERE lower(trim(o.status)) = 'cancelled') AS cancelled
FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN products p ON p.id = o.product_id
LEFT JOIN categories c ON c.id = p.category_id
WHERE o.created_at IS NOT NULL
GROUP BY 1, 2, 3
"""

REVIEWER_ACTIVITY_SQL = f"""
SELECT author, COUNT(*) AS reviews, COUNT(DISTINCT product_id) AS products,
       {_MEAN_2DP.format(s='SUM(rating)', n='COUNT(*)')} AS avg_rating,
       MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM {_DISTINCT_REVIEWS} WHERE author IS NOT NULL GROUP BY author
"""

PRODUCT_RECOMMENDATIONS_SQL = r"""
WITH rated AS (
  SELECT DISTINCT r.author, p.id, p.stock FROM reviews r JOIN products p ON p.id = r.product_id
  WHERE r.author IS NOT NULL AND NOT regexp_full_match(r.author, '(?i)\s*anonymous\s*')
), shared AS (
  SELECT a.id AS product_id, b.id AS recommended_id, COUNT(*) AS shared_reviewers
  FROM rated a JOIN rated b ON a.author = b.author AND a.id <> b.id AND b.stock > 0 GROUP BY ALL
)
SELECT product_id, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY shared_reviewers DESC, recommended_id) AS rank,
       recommended_id, shared_reviewers
FROM shared QUALIFY rank <= 5
"""
