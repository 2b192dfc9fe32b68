"""Named, data-only snapshots of the catalogue, and a versioned catalogue store.

A snapshot is four parquet tables in a fresh attempt folder plus a marker file
written only after all four succeeded; readers ignore attempts without the
marker, so a crash mid-save leaves the previous checkpoint in force.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources import fs
from vitrine.sources.schemas import CATALOG

NAME_PATTERN = re.compile(r"[a-z0-9]([-a-z0-9]*[a-z0-9])?")
MAX_NAME = 48
MARKER = "_CHECKPOINT.json"


def valid_name(name: str) -> bool:
    return bool(name) and len(name) <= MAX_NAME and NAME_PATTERN.fullmatch(name) is not None


def _attempt() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _write_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, int]:
    counts = {}
    for name in CATALOG:
        path = f"{folder}/{name}"
        tables[name].write.mode("error").parquet(path)
        counts[name] = spark.read.parquet(path).count()
    return counts


def _latest_complete(spark: SparkSession, folder: str) -> tuple[str, dict] | None:
    for attempt in reversed(fs.list_dirs(spark, folder)):
        marker = fs.read_json(spark, f"{folder}/{attempt}/{MARKER}")
        if marker is not None:
            return f"{folder}/{attempt}", marker
    return None


def save_checkpoint(spark: SparkSession, tables: dict[str, DataFrame], root: str, name: str) -> dict[str, int] | None:
    """Save the four tables under ``name``; returns row counts, or None for an invalid name.

    Saving under an existing name writes a new attempt; once its marker is
    written it replaces the older one.
    """
    if not valid_name(name):
        return None
    folder = f"{root.rstrip('/')}/{name}/{_attempt()}"
    counts = _write_tables(spark, tables, folder)
    fs.write_json(spark, f"{folder}/{MARKER}", {"name": name, "row_counts": counts})
    return counts


def list_checkpoints(spark: SparkSession, root: str) -> list[str]:
    """Names of complete checkpoints, sorted."""
    return [n for n in fs.list_dirs(spark, root) if valid_name(n) and _latest_complete(spark, f"{root.rstrip('/')}/{n}")]


def load_checkpoint(spark: SparkSession, root: str, name: str) -> dict[str, DataFrame] | None:
    """The tables of the latest complete save of ``name``; None when there is none."""
    if not valid_name(name):
        return None
    found = _latest_complete(spark, f"{root.rstrip('/')}/{name}")
    if found is None:
        return None
    folder, _ = found
    return {t: spark.read.schema(CATALOG[t]).parquet(f"{folder}/{t}") for t in CATALOG}


class CatalogStore:
    """The live catalogue as immutable versions; the latest complete version is current.

    ``commit`` writes all four tables of a new version and then its marker,
    so a version replaces the previous one as a whole or not at all.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> dict[str, DataFrame] | None:
        found = _latest_complete(self.spark, self.root)
        if found is None:
            return None
        folder, _ = found
        return {t: self.spark.read.schema(CATALOG[t]).parquet(f"{folder}/{t}") for t in CATALOG}

    def commit(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        folder = f"{self.root}/{_attempt()}"
        counts = _write_tables(self.spark, tables, folder)
        fs.write_json(self.spark, f"{folder}/{MARKER}", {"row_counts": counts})
        return counts


def restore_checkpoint(store: CatalogStore, root: str, name: str) -> dict[str, int] | None:
    """Replace every table of ``store`` with the checkpoint's rows.

    Returns the row counts now current, or None (and no change) when the
    checkpoint is unknown or incomplete.
    """
    tables = load_checkpoint(store.spark, root, name)
    if tables is None:
        return None
    return store.commit(tables)
