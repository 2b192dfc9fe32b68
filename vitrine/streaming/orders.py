"""Stock allocation on a stream of order requests.

Remaining stock per product is keyed state that survives batches and
restarts and never times out. Products share a fixed number of state entries,
so that a batch makes few calls into Python, however many products it names.
Within a batch the requests of an entry are served in seq order with the same
rounds as the batch allocator, for all its products at once with numpy: refuse
what exceeds the remaining stock, accept the prefix whose running total fits,
repeat on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitrine.operators import writes

REQUEST_SCHEMA = "seq bigint, received_at timestamp, method string, path string, body string"
OUTCOME_SCHEMA = "seq bigint, code int, error string, order_id bigint, product_id bigint, quantity bigint"


# products are spread over so many state entries; a checkpoint holds for one number only
STOCK_ENTRIES = 1024
_STATE = "products binary, stock binary"


def _allocate(max_order_id: int):
    # the fold is defined inside the factory so the pickled function carries it to the workers
    def fold_stock(left: np.ndarray, product: np.ndarray, quantity: np.ndarray) -> np.ndarray:
        """Serve requests, ordered by product, against ``left[product]`` and lower it; returns the accepted mask."""
        accepted = np.zeros(len(quantity), dtype=bool)
        pending = np.arange(len(quantity))
        while len(pending := pending[quantity[pending] <= left[product[pending]]]):
            of, wanted = product[pending], quantity[pending]
            total = np.cumsum(wanted)
            first = np.searchsorted(of, of)  # where the product's pending requests begin
            fits = total - (total - wanted)[first] <= left[of]
            accepted[pending[fits]] = True
            np.subtract.at(left, of[fits], wanted[fits])
            pending = pending[~fits]
        return accepted

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["product_id", "seq"], ignore_index=True)
        ids, first, product = np.unique(pdf["product_id"].to_numpy("int64"), return_index=True, return_inverse=True)
        left = pdf["stock"].to_numpy("int64")[first]
        if state.exists:
            known, stock = (np.frombuffer(part, "<i8") for part in state.get)
            _, here, there = np.intersect1d(ids, known, assume_unique=True, return_indices=True)
            left[here] = stock[there]
            others = ~np.isin(known, ids, assume_unique=True)
        else:
            known = stock = np.empty(0, "<i8")
            others = np.empty(0, bool)
        accepted = fold_stock(left, product, pdf["quantity"].to_numpy("int64"))
        state.update((np.concatenate([known[others], ids]).astype("<i8").tobytes(), np.concatenate([stock[others], left]).astype("<i8").tobytes()))
        out = pdf[["seq", "product_id", "quantity"]].copy()
        out["code"] = np.where(accepted, 201, 409).astype("int32")
        out["error"] = out["code"].map(ERRORS)
        out["order_id"] = np.where(accepted, max_order_id + out["seq"], None)
        yield out[["seq", "code", "error", "order_id", "product_id", "quantity"]]

    return update


ERRORS = {
    500: writes.ERR_NOT_A_NUMBER, 400: writes.ERR_ORDER_REQUIRED, 404: writes.ERR_PRODUCT_NOT_FOUND,
    409: writes.ERR_INSUFFICIENT, 201: None,
}


def order_outcomes(requests: DataFrame, products: DataFrame, max_order_id: int) -> DataFrame:
    """Outcome of every ``POST /api/orders`` request on the stream.

    Stateless checks (body, quantity, product id) run first; a stream-static
    join with the starting products supplies existence and opening stock;
    the stateful step keeps remaining stock per product. Requests that stock
    cannot decide, and those for more than the opening stock, are answered
    without it, so that they gather under no key.
    """
    r = requests.filter((F.col("method") == "POST") & (F.col("path") == "/api/orders")).withColumn(
        "obj", writes.parse_object(F.col("body"))
    )
    f = writes.order_fields(F.col("obj"))
    parsed = r.select(
        "seq", f["refused"].alias("refused"), f["quantity"].cast("long").alias("quantity"), f["product_id"].alias("product_id"),
    )
    stock = products.select(F.col("id").alias("product_id"), F.col("stock").cast("long").alias("stock"))
    joined = parsed.join(stock, "product_id", "left")
    pre = F.coalesce("refused", F.when(F.col("stock").isNull(), 404).when(F.col("quantity") > F.col("stock"), 409))
    checked = joined.select("seq", "product_id", "quantity", "stock", pre.alias("pre_code"))
    errors = F.create_map(*(F.lit(x) for code, text in ERRORS.items() if text for x in (code, text)))
    refused = checked.filter("pre_code is not null").select(
        "seq", F.col("pre_code").cast("int").alias("code"), errors[F.col("pre_code")].alias("error"),
        F.lit(None).cast("long").alias("order_id"), "product_id", "quantity",
    )
    entry = F.pmod(F.xxhash64("product_id"), F.lit(STOCK_ENTRIES)).alias("entry")
    keyed = checked.filter("pre_code is null").select("seq", "product_id", "quantity", "stock", entry)
    return refused.unionByName(keyed.groupBy("entry").applyInPandasWithState(
        _allocate(max_order_id), OUTCOME_SCHEMA, _STATE, "append", GroupStateTimeout.NoTimeout
    ))


def run_order_allocation(
    spark: SparkSession, source: str, products: DataFrame, orders: DataFrame, sink: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = 100,
) -> StreamingQuery:
    """Allocate stock as requests arrive; append outcomes and accepted orders to sinks.

    Each batch is written under its batch id, so a batch replayed after a
    failure overwrites its own output instead of adding to it. At most
    ``max_files_per_trigger`` files make a batch, also when a backlog waits;
    without that limit a batch takes all files that wait, and only batches
    need to arrive in seq order, not the files of each.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    max_id = orders.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    outcomes = order_outcomes(reader.parquet(source), products, int(max_id))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.select("seq", "code", "error", "order_id").write.mode("overwrite").parquet(f"{sink}/outcomes/batch_id={batch_id}")
        batch.filter(F.col("code") == 201).select(
            F.col("order_id").alias("id"), "product_id", F.col("quantity").cast("int").alias("quantity"),
            F.lit("pending").alias("status"), F.current_timestamp().alias("created_at"),
        ).write.mode("overwrite").parquet(f"{sink}/orders/batch_id={batch_id}")
        batch.unpersist()

    q = outcomes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("append")
    return q.trigger(**(trigger or {"processingTime": "1 second"})).start()
