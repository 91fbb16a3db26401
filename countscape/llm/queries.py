"""Predefined jobs over a corpus directory, each a function of (spark, data_dir).

The directory holds the Parquet tables `documents`, `labels`, `benchmark` and `embeddings`. The jobs
pin the production settings and summarize long lists as counts and digests for easy comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from countscape.llm import (
    decontamination,
    lexicon_training,
    line_dedup,
    packing,
    personal_data,
    secret_scan,
    simhash,
    toxicity,
)
from countscape.llm.corpus import read_table
from countscape.llm.nearest import VectorIndex
from countscape.llm.tokens import Encoder, vocabulary_path
from countscape.session import new_scratch_path

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        documents, fit_corpus_lexicon(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join("terms", ",").alias("terms"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduped = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "text", "n_lines", size("removed_lines").alias("n_removed")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: overlapping words and matched items."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    clusters = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the four main kinds."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _summarize_spans(detections, ["email", "ip", "card", "phone"])


def secret_spans(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the three generic kinds.

    If `ledger_dir` is omitted, the scan creates a new ledger in the cluster's scratch space.
    """
    detections = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"),
        ledger_dir or new_scratch_path(spark, "ledger"),
    )
    kinds = lit([rule.kind for rule in secret_scan.RULES])

    def to_sortable_span(finding: Column) -> Column:
        rank = array_position(kinds, finding["kind"]).alias("rank")
        start, end, kind = (
            finding[name].alias(name) for name in ("start", "end", "kind")
        )
        return struct(start, rank, end, kind)

    spans = sort_array(transform("findings", to_sortable_span))
    return _summarize_spans(
        detections.withColumn("spans", spans), ["assign", "access", "hex"]
    )


def fit_corpus_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Fit a lexicon on the corpus labels, excluding the 25% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return lexicon_training.fit_lexicon(
        read_table(spark, data_dir, "documents"), labels
    )


def load_corpus_encoder(
    spark: SparkSession, vocabulary_dir: str | None = None
) -> Encoder:
    """Load the production tokenizer."""
    return Encoder.load(
        spark, vocabulary_path(VOCABULARY_FILE, vocabulary_dir), by_word=True
    )


def pack_with_checksums(
    documents: DataFrame, vocabulary_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production settings and add a CRC-32 of each chunk's token ids."""
    encoder = load_corpus_encoder(documents.sparkSession, vocabulary_dir)
    return packing.pack_documents(documents, encoder, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _summarize_spans(detections: DataFrame, main_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in main_kinds
        ),
        sha2(format_spans(filter_spans(*main_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
