"""Failure reports: evidence assembly with secret redaction, collection levels,
grounding of diagnoses, provenance edges, clusters and summaries.

A report's evidence and diagnoses arrive as JSON arrays on the report row, so
everything that concerns one report (redaction, content ids, grounding) is
computed on that row; only cross-report results shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.schemas import DIAGNOSES, EVIDENCE, EVIDENCE_IDS, PR_FILES, PR_HEAD

_log = logging.getLogger(__name__)
REDACTED = "[REDACTED]"
# Secret patterns, applied in this order, keys matched case-insensitively:
# the token after `Bearer ` up to white space, first because it can follow `password=`;
# the value after `password=` up to white space; the password of a
# `scheme://user:password@` connection string, up to the last `@` before the
# path. A port (digits before a slash) is no password.
SECRET_PATTERNS = [
    (r"(?i)(bearer )[^\s]+", "$1" + REDACTED),
    (r"(?i)(password=)[^\s]+", "$1" + REDACTED),
    (r"(?i)([a-z][a-z0-9+.\-]*://[^:/?#@\s]*:)(?![0-9]{1,5}[/?#])[^@\s]+(?:@[^@/?#\s]*(?=@))*(@)", "$1" + REDACTED + "$2"),
]

LEVEL_TYPES = {
    "C1": ["PodLog", "JobLog"],
    "C2": ["PodLog", "JobLog", "KubernetesEvent"],
    "C3": ["PodLog", "JobLog", "KubernetesEvent", "TestResult"],
    "C4": None,
    "C5": None,
}


def evidence_items(reports: DataFrame) -> DataFrame:
    """One row per evidence item: report_id, position (0-based) and the item fields."""
    ev = reports.select(
        "report_id", F.posexplode(F.coalesce(F.from_json("evidence", EVIDENCE), F.array().cast(EVIDENCE))).alias("position", "e")
    )
    e = F.col("e")
    return ev.select(
        "report_id", F.col("position").cast("int"), e["id"].alias("id"), e["type"].alias("type"),
        e["source"].alias("source"), e["resource"].alias("resource"), e["message"].alias("message"),
        e["timestamp"].try_cast("timestamp").alias("timestamp"), e["relevance"].alias("relevance"),
        e["redacted"].alias("redacted"),
    )


def redact(message: Column) -> Column:
    out = message
    for pattern, repl in SECRET_PATTERNS:
        out = F.regexp_replace(out, pattern, repl)
    return out


def content_id(type_: Column, source: Column, resource: Column, message: Column) -> Column:
    """Lower-case hex SHA-256 of type, source, resource and message joined by line feeds."""
    parts = [F.coalesce(c, F.lit("")) for c in (type_, source, resource, message)]
    return F.sha2(F.concat_ws("\n", *parts), 256)


def assemble_evidence(items: DataFrame) -> DataFrame:
    """Redact secrets, derive content ids and keep one item per (report_id, id).

    Of repeated items the earliest (null times last), then the first listed, is kept.
    """
    red = redact(F.col("message"))
    changed = F.coalesce(red != F.col("message"), F.lit(False))
    prepared = items.select(
        "report_id", "position", "type", "source", "resource", red.alias("message"), "timestamp", "relevance",
        (F.coalesce(F.col("redacted"), F.lit(False)) | changed).alias("redacted"),
        F.col("id").alias("original_id"),
    ).withColumn("id", content_id(F.col("type"), F.col("source"), F.col("resource"), F.col("message")))
    fields = ["position", "type", "source", "resource", "message", "timestamp", "relevance", "redacted", "original_id"]
    best = prepared.groupBy("report_id", "id").agg(
        F.min(F.struct(
            F.col("timestamp").isNull().alias("_no_ts"), F.col("timestamp").alias("_ts"), F.col("position").alias("_pos"), *fields
        )).alias("b")
    )
    return best.select("report_id", "id", *[F.col("b")[f].alias(f) for f in fields])


def build_evidence(test_runs: DataFrame, pull_requests: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Evidence on every finished run with a failed test: the failed results, the files of the
    tested push and what happened in the environment during the ``days`` before the run's end.

    Messages are redacted; items of a run with equal contents share an ``id`` and appear once.
    """
    results = F.from_json("results", "array<struct<suite:string,name:string,status:string,logs_url:string>>")
    runs = test_runs.filter(F.col("finished_at").isNotNull()).select(
        "run_id", "pr_number", "commit_sha", "finished_at", F.filter(results, lambda r: r["status"] == "Failed").alias("failed")
    ).filter(F.size("failed") > 0)

    def items(rows: DataFrame, type_: str, source: str, resource: Column, message: Column) -> DataFrame:
        return rows.select(
            "run_id", F.lit(type_).alias("type"), F.lit(source).alias("source"), resource.alias("resource"),
            redact(F.coalesce(message, F.lit(""))).alias("message"),
        )

    def text(column: Column) -> Column:
        return F.coalesce(column, F.lit(""))

    r, f = F.col("r"), F.col("f")
    pushes = pull_requests.select(F.col("number").alias("pr_number"), F.from_json("head", PR_HEAD)["sha"].alias("commit_sha"), "files")
    files = runs.select("run_id", "pr_number", "commit_sha").join(pushes, ["pr_number", "commit_sha"]).select("run_id", F.explode(F.from_json("files", PR_FILES)).alias("f"))
    ends = runs.select("run_id", "finished_at", F.concat(F.lit("preview-pr-"), F.col("pr_number").cast("string")).alias("environment"))
    before = F.unix_micros("finished_at") - F.unix_micros("occurred_at")
    recent = events.select("environment", "type", "message", "occurred_at").join(ends, "environment").filter(before.between(0, days * 86_400_000_000))
    found = items(runs.select("run_id", F.explode("failed").alias("r")), "TestResult", "test-runner", F.concat(text(r["suite"]), F.lit("/"), text(r["name"])), r["logs_url"])
    found = found.unionByName(items(files, "ChangedFile", "git", F.concat(F.lit("file:"), text(f["filename"])), f["patch"]))
    found = found.unionByName(items(recent, "ReconcileEvent", "env-controller", text(F.col("type")), F.col("message")))
    ids = content_id(F.col("type"), F.col("source"), F.col("resource"), F.col("message"))
    return found.select("run_id", ids.alias("id"), "type", "source", "resource", "message").dropDuplicates(["run_id", "id"])


# A secret that is still readable: a value after `password=` or `Bearer `, or the password of a
# `scheme://user:password@` connection string, that does not start with the redaction mark.
_KEPT = r"(?!\[REDACTED\])"
EXPOSED = rf"(?i:password=|bearer ){_KEPT}\S|[A-Za-z0-9+.\-]://[^:/?#\s]*:{_KEPT}[^/?#\s]+@"


def exposed_items(items: DataFrame) -> DataFrame:
    """Where evidence still shows a secret: report, position, type and source, without the message."""
    return items.filter(F.col("message").rlike(EXPOSED)).select("report_id", "position", "type", "source")


def redaction_audit(items: DataFrame) -> DataFrame:
    """Per report and source: items, those marked redacted and those whose message still shows a secret."""
    return items.groupBy("report_id", "source").agg(
        F.count(F.lit(1)).alias("items"), F.count_if("redacted").alias("redacted"), F.count_if(F.col("message").rlike(EXPOSED)).alias("exposed")
    )


def filter_evidence(items: DataFrame, level: str = "C5", relevance: str | None = None) -> DataFrame:
    """The items a collection level admits, optionally of one relevance only."""
    if level not in LEVEL_TYPES:
        raise ValueError(f"unknown level {level!r}")
    out = items
    if LEVEL_TYPES[level] is not None:
        out = out.filter(F.col("type").isin(*LEVEL_TYPES[level]))
    if relevance is not None:
        out = out.filter(F.col("relevance") == F.lit(relevance))
    return out


def _known_ids() -> Column:
    ev = F.coalesce(F.from_json("evidence", EVIDENCE_IDS), F.array().cast(EVIDENCE_IDS))
    return F.filter(F.transform(ev, lambda e: e["id"]), lambda i: i.isNotNull())


def _diagnoses() -> Column:
    return F.coalesce(F.from_json("diagnoses", DIAGNOSES), F.array().cast(DIAGNOSES))


def _is_known(ref: Column, known: Column) -> Column:
    return ref.isNotNull() & F.coalesce(F.array_contains(known, ref), F.lit(False))


def diagnosis_rows(reports: DataFrame) -> DataFrame:
    """One row per diagnosis with its report's known evidence ids."""
    d = reports.select("report_id", _known_ids().alias("known"), F.posexplode(_diagnoses()).alias("diagnosis_position", "d"))
    return d.select(
        "report_id", F.col("diagnosis_position").cast("int"), "known",
        F.col("d")["category"].alias("category"), F.col("d")["component"].alias("component"),
        F.col("d")["severity"].alias("severity"),
        F.coalesce(F.col("d")["evidence_refs"], F.array().cast("array<string>")).alias("refs"),
    )


def check_grounding(reports: DataFrame, mode: str = "grounded") -> DataFrame:
    """Citations that point at no evidence of the same report; ``grounded`` strips them."""
    if mode not in ("grounded", "freeform"):
        raise ValueError(f"unknown mode {mode!r}")
    d = diagnosis_rows(reports)
    unknown = F.filter("refs", lambda r: ~_is_known(r, F.col("known")))
    kept = F.filter("refs", lambda r: _is_known(r, F.col("known"))) if mode == "grounded" else F.col("refs")
    return d.select(
        "report_id", "diagnosis_position", unknown.alias("unknown_refs"), kept.alias("evidence_refs"),
        (F.size(unknown) == 0).alias("grounded"),
    )


def provenance_edges(reports: DataFrame, level: str = "C5") -> DataFrame:
    """The provenance graph as distinct (src_kind, src, dst_kind, dst) edges."""
    if level != "C5":
        return reports.sparkSession.createDataFrame([], "src_kind string, src string, dst_kind string, dst string")

    def edge(sk, s, dk, d):
        return F.struct(F.lit(sk).alias("src_kind"), s.cast("string").alias("src"), F.lit(dk).alias("dst_kind"), d.cast("string").alias("dst"))

    rid = F.col("report_id").cast("string")
    known = _known_ids()
    fixed = F.array(
        edge("pull_request", F.col("pr_number"), "commit", F.col("commit_sha")),
        edge("commit", F.col("commit_sha"), "environment", F.col("environment")),
        edge("environment", F.col("environment"), "namespace", F.col("namespace")),
        edge("namespace", F.col("namespace"), "report", rid),
    )
    to_evidence = F.transform(known, lambda i: edge("report", rid, "evidence", i))
    diags = _diagnoses()
    to_diag = F.flatten(F.transform(diags, lambda d, i: F.transform(
        F.filter(F.coalesce(d["evidence_refs"], F.array().cast("array<string>")), lambda r: _is_known(r, known)),
        lambda r: edge("evidence", r, "diagnosis", F.concat(rid, F.lit(":"), i.cast("string"))),
    )))
    edges = reports.select(F.explode(F.concat(fixed, to_evidence, to_diag)).alias("e")).select("e.*")
    return edges.distinct()


def diagnosis_summary(reports: DataFrame) -> DataFrame:
    """Per (category, component): diagnoses, reports, critical and ungrounded counts, mean citations."""
    d = diagnosis_rows(reports)
    ungrounded = F.exists("refs", lambda r: ~_is_known(r, F.col("known")))
    return d.groupBy("category", "component").agg(
        F.count(F.lit(1)).alias("diagnoses"), F.count_distinct("report_id").alias("reports"),
        F.count_if(F.coalesce(F.col("severity") == "critical", F.lit(False))).alias("critical"),
        F.count_if(ungrounded).alias("ungrounded"), F.avg(F.size("refs")).alias("mean_refs"),
    )


def _link_keys(reports: DataFrame) -> DataFrame:
    """(report_id, key) pairs: a report links to its pull request, environment and evidence contents."""
    base = reports.select("report_id", "pr_number", "environment", "evidence")
    pr = base.filter(F.col("pr_number").isNotNull()).select("report_id", F.concat(F.lit("pr:"), F.col("pr_number").cast("string")).alias("key"))
    env = base.filter(F.col("environment").isNotNull()).select("report_id", F.concat(F.lit("env:"), F.col("environment")).alias("key"))
    items = evidence_items(base)
    ev = items.select(
        "report_id",
        F.concat(F.lit("ev:"), F.sha2(F.to_json(F.array(F.col("type"), F.col("source"), F.col("resource"), F.col("message"))), 256)).alias("key"),
    )
    return pr.unionByName(env).unionByName(ev).distinct()


def failure_clusters(reports: DataFrame) -> DataFrame:
    """Connected groups of reports linked by pull request, environment or identical evidence.

    Min-label propagation on the bipartite report-key graph: every key takes
    the smallest label of its reports and every report the smallest label of
    its keys; then each report also takes its label's own label (pointer
    jumping), which shortens long chains so rounds grow with the logarithm of
    a cluster's diameter. Labels only decrease, so a round that leaves their
    sum unchanged is the fixpoint. Each round is a few partially aggregated
    group-bys and joins; its labels are written to the shared checkpoint folder.
    Returns report_id, cluster_id (the smallest report_id of its cluster) and cluster_size.
    """
    from vitrine.session import materialize

    edges = materialize(_link_keys(reports), "cluster-edges")
    label_sum = F.sum(F.col("label").cast("decimal(38,0)"))
    labels = materialize(
        reports.select("report_id").distinct().select("report_id", F.col("report_id").alias("label")), "cluster-labels"
    )
    total = labels.agg(label_sum).first()[0]
    rounds = 0
    while True:
        rounds += 1
        key_label = edges.join(labels, "report_id").groupBy("key").agg(F.min("label").alias("klabel"))
        proposed = edges.join(key_label, "key").groupBy("report_id").agg(F.min("klabel").alias("plabel"))
        hooked = labels.join(proposed, "report_id", "left").select(
            "report_id", F.least(F.col("label"), F.coalesce(F.col("plabel"), F.col("label"))).alias("label")
        )
        parents = hooked.select(F.col("report_id").alias("label"), F.col("label").alias("_grand"))
        jumped = hooked.join(parents, "label", "left").select(
            "report_id", F.least(F.col("label"), F.coalesce(F.col("_grand"), F.col("label"))).alias("label")
        )
        labels = materialize(jumped, "cluster-labels")
        new_total = labels.agg(label_sum).first()[0]
        if new_total == total:
            break
        total = new_total
    _log.info("failure clusters converged in %d rounds", rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("report_id", F.col("label").alias("cluster_id"), "cluster_size")


def diagnosis_lineage(reports: DataFrame) -> DataFrame:
    """For every evidence item a diagnosis cites, the first report, commit and pull request that showed the same evidence.

    Evidence is the same when type, source, resource and message are, whatever
    its id. ``reports`` counts the reports that hold it. Citations are resolved
    on the report's own row; only digests of the evidence cross reports, with
    one row per report and digest added up before the shuffle.
    """

    def digest(e: Column) -> Column:
        return F.sha2(F.to_json(F.struct(e["type"], e["source"], e["resource"], e["message"]), {"ignoreNullFields": "false"}), 256)

    items = F.transform(F.coalesce(F.from_json("evidence", EVIDENCE), F.array().cast(EVIDENCE)), lambda e: F.struct(e["id"].alias("id"), digest(e).alias("digest")))
    here = ["report_id", "pr_number", "commit_sha", "created_at"]
    held = reports.select(*here, "diagnoses", F.explode(F.array(items)).alias("items"))

    shown = held.select(*here, F.explode(F.array_distinct(F.transform("items", lambda i: i["digest"]))).alias("digest"))
    first = F.min(F.struct("created_at", "report_id", "pr_number", "commit_sha"))
    history = shown.groupBy("digest").agg(F.count(F.lit(1)).alias("reports"), first.alias("first"))

    cited = held.select(*here[:3], "items", F.posexplode(F.from_json("diagnoses", DIAGNOSES)).alias("diagnosis_position", "diagnosis"))
    refs = cited.select(*here[:3], "items", "diagnosis_position", F.explode(F.array_distinct("diagnosis.evidence_refs")).alias("evidence_id"))
    found = F.try_element_at(F.filter("items", lambda i: i["id"] == F.col("evidence_id")), F.lit(1))["digest"]
    refs = refs.withColumn("digest", found).filter("digest is not null").drop("items")
    return refs.join(history, "digest").select(
        "report_id", F.col("diagnosis_position").cast("int"), "evidence_id", "pr_number", "commit_sha", "reports",
        F.col("first.report_id").alias("first_report_id"), F.col("first.pr_number").alias("first_pr_number"), F.col("first.commit_sha").alias("first_commit_sha"),
    )
