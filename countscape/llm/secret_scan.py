"""Incremental secret scanning over the full version history of a set of files.

A *blob* is a unique file content, addressed by its SHA-256. The *ledger* is a Parquet directory
that records which rule versions have scanned which blobs, along with their findings. A scan only
processes (blob, rule) pairs missing from the ledger, so duplicate files are scanned once, and
adding or editing a rule runs only that rule. The ledger stores offsets, never secret values.

The ledger is append-only and each row is self-contained, so a scan can be interrupted at any
point and safely rerun.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countscape.llm import corpus
from countscape.llm.sieve import BloomFilter
from countscape.operators.joins import join_salted
from countscape.session import materialize
from countscape.sources.storage import Storage

LEDGER_SCHEMA = """blob binary, rules array<string>,
    findings array<struct<start int, end int, kind string, rule string>>"""


@dataclass(frozen=True)
class Rule:
    """Detection rule that reports leftmost, non-overlapping regex matches as findings of `kind`.

    The secret is the named group `secret` if present, otherwise the whole match. A match is dropped
    if its secret is shorter than `min_length` or has under `min_entropy` bits per character.
    """

    kind: str
    pattern: str
    min_length: int = 0
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        """Identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            secret = match.groupdict().get("secret") or match[0]
            if len(secret) >= self.min_length and _entropy(secret) >= self.min_entropy:
                yield match.span()


# Three generic secret patterns, followed by published key and token formats.
RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f][0-9a-f]{31,}"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("github_token", r"gh[oprsu]_[A-Za-z0-9]{36,}", min_entropy=3.0),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}", min_entropy=3.0),
    Rule(
        "url_password",
        r"://[^\s:/@]++:(?P<secret>[^\s/@]++)@",
        min_length=6,
        min_entropy=2.0,
    ),
)


def scan_secrets(
    file_versions: DataFrame,
    ledger_dir: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each input row's `keys`, `blob` hash and `findings`, with findings sorted by start.

    `file_versions` has one `text` per version, identified by `keys` such as path and commit. Keys
    must not be named blob or findings. The ledger in `ledger_dir` is created or updated first.
    Only findings from `rules` are reported, as (start, end, kind, rule). Offsets are in code
    points, with an exclusive end. Null text is treated as the empty blob. Duplicate rows and null
    keys get no special handling.
    """
    if {"blob", "findings"} & set(keys):
        raise ValueError(
            "blob and findings are names of the result, and cannot be keys"
        )
    spark = file_versions.sparkSession
    Storage(spark).make_folder(ledger_dir)
    rule_versions = lit(sorted({rule.version for rule in rules})).cast("array<string>")

    def read_ledger() -> DataFrame:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)

    contents = file_versions.select(
        struct(*keys).alias("key"), corpus.to_utf8_bytes().alias("text")
    )
    blob_hashes, _ = materialize(contents.select("key", _content_hash()))
    pending, n_pending = materialize(
        _find_pending_scans(blob_hashes, read_ledger(), rule_versions)
    )
    if n_pending:
        _scan(_attach_blob_text(pending, n_pending, contents), rules).write.mode(
            "append"
        ).parquet(ledger_dir)

    findings, _ = materialize(
        read_ledger()
        .select("blob", explode("findings").alias("finding"))
        .where(array_contains(rule_versions, col("finding.rule")))
        .groupBy("blob")
        .agg(sort_array(collect_set("finding")).alias("findings"))
    )
    return join_salted(blob_hashes, findings, ["blob"], "left").select(
        "key.*", "blob", coalesce("findings", array()).alias("findings")
    )


def _content_hash() -> Column:
    return unhex(sha2("text", 256)).alias("blob")


def _find_pending_scans(
    blob_hashes: DataFrame, ledger: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return blobs with pending `rules`, each with the key hash of one source row as `holder`."""
    null = lit(None)
    input_blobs = blob_hashes.select(
        "blob", xxhash64("key").alias("holder"), null.alias("rules")
    )
    pending_rules = array_except(rule_versions, flatten(collect_list("rules")))
    return (
        input_blobs.union(ledger.select("blob", null, "rules"))
        .groupBy("blob")
        .agg(F.min("holder").alias("holder"), pending_rules.alias("rules"))
        .where(col("holder").isNotNull() & (size("rules") > 0))
    )


def _attach_blob_text(
    pending: DataFrame, n_pending: int, contents: DataFrame
) -> DataFrame:
    """Join each pending blob to one copy of its text.

    Including `holder` in the join key avoids skew from heavily duplicated blobs.
    """
    bloom_filter = BloomFilter.of(pending, col("holder"), n_pending)
    candidates = bloom_filter.keep(
        contents.select(xxhash64("key").alias("holder"), "text"), col("holder")
    )
    joined = candidates.select("*", _content_hash()).join(pending, ["holder", "blob"])
    return joined.dropDuplicates(["holder", "blob"]).select("blob", "rules", "text")


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}
    schema = to_arrow_schema(StructType.fromDDL(LEDGER_SCHEMA))

    def apply_rules(
        rule_versions: list[str], text: str
    ) -> list[tuple[int, int, str, str]]:
        return [
            (*span, rules_by_version[version].kind, version)
            for version in rule_versions
            for span in rules_by_version[version].find(text)
        ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in corpus.chunks(batches, "text"):
            blob_hashes, rule_versions, texts = chunk.to_pydict().values()
            findings = list(map(apply_rules, rule_versions, map(corpus.decoded, texts)))
            yield pa.record_batch([blob_hashes, rule_versions, findings], schema=schema)

    return blobs.mapInArrow(scan_batches, LEDGER_SCHEMA)


def _entropy(secret: str) -> float:
    """Return the Shannon entropy in bits per character."""
    return sum(
        n / len(secret) * math.log2(len(secret) / n) for n in Counter(secret).values()
    )
