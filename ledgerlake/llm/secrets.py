"""Secrets in texts, and who else holds them.

Credentials are found by pattern. A corpus-wide count of owners and
repositories per credential then tells examples that everybody copies from
credentials that only their owner has. That count also decides about tokens
that no pattern names: an opaque token is reported only where few owners have
it in few repositories and it looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.spans import Rule, apart, listed, with_spans
from ledgerlake.llm.tables import filled, row_key, table
from ledgerlake.session import stored

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
RULES = [
    Rule("assign", ASSIGNED, lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 8,
         lambda m: F.regexp_extract(m, ASSIGNED, 2)),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: F.length(m) >= 16),
    Rule("hex", r"[0-9a-f]{32,}", lambda m: F.length(m) >= 32),
]
# A long token that mixes digits, capitals and small letters, as keys do and words don't.
OPAQUE = Rule("opaque", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
              lambda m: m.rlike("[0-9]") & m.rlike("[A-Z]") & m.rlike("[a-z]") & ~m.contains("//"))
PLACEHOLDER = r"(?i)example|sample|changeme|placeholder|your|dummy|xxxx|1234567|abcdef"


def looks_live(value: Column, min_symbols: int = 8) -> Column:
    """Enough different characters, and none of the words that mark an example."""
    return (F.size(F.array_distinct(F.split(value, ""))) >= min_symbols) & ~value.rlike(PLACEHOLDER)


def ownership(found: DataFrame, max_owners: int = 2, max_repositories: int = 10) -> DataFrame:
    """Per credential digest: distinct repositories and owners, and whether it is widely copied.

    ``found`` has (digest, repository, owner, text_key). Many owners make a
    credential widely copied, and so do many repositories of a few owners.
    Exact copies of a text count as one repository. All counts are grouped on
    an evenly spread key first, so an example held by a third of all documents
    is combined before it meets in one task.
    """
    texts = found.groupBy("digest", "text_key").agg(F.min("repository").alias("repository"))
    repositories = texts.select("digest", "repository").distinct().groupBy("digest").agg(F.count(F.lit(1)).alias("repositories"))
    owners = found.select("digest", "owner").distinct().groupBy("digest").agg(F.count(F.lit(1)).alias("owners"))
    return owners.join(repositories, "digest").withColumn(
        "shared", (F.col("owners") > max_owners) | (F.col("repositories") > max_repositories))


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", max_owners: int = 2, max_repositories: int = 10) -> DataFrame:
    """One row per document: its spans by pattern, and all spans with their ownership.

    Returns ``doc_id``, ``base`` (spans of the named patterns) and ``spans``
    (those and owner-specific opaque tokens), each span with start, end,
    kind, digest of the value, and ``shared`` (widely copied) and ``live``
    flags in ``spans``. A null text counts as empty; a null owner is an owner
    of its own; repeated rows are reported once each; other columns are
    ignored. Values themselves are not returned.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"), row_key(doc_id, text).alias("row_key"),
                       filled(F.col(text)).alias("text"))
    kinds = with_spans(rows, "text", [*RULES, OPAQUE])
    base = F.concat(*(F.col(f"spans_{r.kind}") for r in RULES))
    found = kinds.withColumn("base", base).withColumn("extra", apart(F.col("spans_opaque"), F.col("base")))
    digested = lambda spans: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"),
        F.sha2(s["value"], 256).alias("digest"), looks_live(s["value"]).alias("live")))
    found = stored(found.select("doc_id", "repository", "owner", "row_key", F.xxhash64("text").alias("text_key"),
                                digested("base").alias("base"), digested("extra").alias("extra")), "secrets")

    each = found.where((F.size("base") > 0) | (F.size("extra") > 0)).select(
        "doc_id", "repository", "owner", "row_key", "text_key", F.explode(F.concat("base", "extra")).alias("span"))
    verdict = ownership(each.select(F.col("span.digest").alias("digest"), "repository", "owner", "text_key"), max_owners, max_repositories)
    judged = (each.withColumn("digest", F.col("span.digest")).join(verdict, "digest")
              .where((F.col("span.kind") != OPAQUE.kind) | (F.col("span.live") & ~F.col("shared")))
              .groupBy("row_key", F.col("doc_id").alias("id"))
              .agg(F.collect_set(F.struct("span.start", "span.rank", "span.end", "span.kind", "span.digest",
                                          "shared", (F.col("span.live") & ~F.col("shared")).alias("live"))).alias("spans")))
    return (found.join(judged, (found["row_key"] == judged["row_key"]) & found["doc_id"].eqNullSafe(judged["id"]), "left")
            .select("doc_id", "base", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans")))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with each document as a repository and its source as the owner."""
    found = scan_secrets(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(r.kind) for r in RULES), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["shared"])).cast("long").alias("n_shared"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
