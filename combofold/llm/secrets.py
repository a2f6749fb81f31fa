"""Secret scan over every version of every file, each content once.

A text is identified by its SHA-256, whatever paths and versions hold it. The
ledger is an append-only table of which content was scanned by which version
of the rules, with the findings. A scan reads only content that the ledger
doesn't have for the current rules, and joins the findings back to all paths.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from combofold.llm.common import map_texts
from combofold.session import reliable_checkpoint

# Kind, pattern, group that must reach a length, and that length. A match that is too short is dropped.
RULES = [
    ("assign", re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]

# Findings of other rules are not reused.
RULES_VERSION = hashlib.sha256(repr([(kind, rule.pattern, *rest) for kind, rule, *rest in RULES]).encode()).hexdigest()[:16]
LEDGER = "blob string, rules string, spans array<string>"

# Cheap tests on the lower-cased bytes that each rule's matches pass.
_HINTS = {
    "assign": lambda low: any(word in low for word in (b"passw", b"secret", b"token", b"apikey", b"api_key")),
    "access": lambda low: b"akia" in low,
    "hex": re.compile(rb"[0-9a-f]{16}").search,
}


def secret_spans(text: bytes | None) -> list[str]:
    """Findings as kind:start:end in characters, by start and then in the order of the rules."""
    low = (text or b"").lower()
    rules = [(i, *rule) for i, rule in enumerate(RULES) if _HINTS[rule[0]](low)]
    if not rules:
        return []
    decoded = text.decode()
    found = [(m.start(), i, m.end()) for i, _, pattern, group, least in rules
             for m in pattern.finditer(decoded) if m.end(group) - m.start(group) >= least]
    return [f"{RULES[i][0]}:{start}:{end}" for start, i, end in sorted(found)]


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        scans = spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        scans = spark.createDataFrame([], LEDGER)
    return scans.where(F.col("rules") == RULES_VERSION)


def scan_versions(versions: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """Scan what is new, add it to the ledger, and return the findings of all ``versions``.

    Returns the columns of ``versions`` except the text, ``blob`` (the SHA-256)
    and ``spans``. A null text counts as empty. Repeated rows come back as
    often as they came; columns named like the results are replaced. A run
    that stops before the ledger is written leaves it as it was, and one that
    is repeated afterwards scans nothing.
    """
    spark = versions.sparkSession
    named = versions.withColumn("blob", F.sha2(F.coalesce(text_col, F.lit("")), 256)).drop("spans")
    paths = reliable_checkpoint(named.drop(text_col))
    # Copies go first, where they are read, so that those of a hot content don't meet in the join.
    unseen = (named.select("blob", F.col(text_col).alias("text")).dropDuplicates(["blob"])
              .join(_read_ledger(spark, ledger).select("blob"), "blob", "left_anti"))
    scanned = map_texts(unseen, "text", {"spans": "array<string>"}, lambda: lambda texts: {"spans": [secret_spans(t) for t in texts]})
    scanned.select("blob", F.lit(RULES_VERSION).alias("rules"), "spans").write.mode("append").parquet(ledger)
    # Two scans at a time may both have added a blob. Written out first, so that the join can split the paths of a hot one.
    findings = reliable_checkpoint(_read_ledger(spark, ledger).select("blob", "spans").dropDuplicates(["blob"]))
    return paths.join(findings, "blob")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span.startswith(f"{kind}:"))).cast("long")


def secret_report(docs: DataFrame, ledger: str) -> DataFrame:
    """Per document: findings of each kind, a digest of their positions, and the positions."""
    spans = F.array_join("spans", ",")
    return scan_versions(docs.select("doc_id", "text"), ledger).select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind, *_ in RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
