"""Jobs that run each corpus operator on a full table with production settings and return a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    make_valid_utf8,
    sha1,
    sha2,
    size,
)

from shelfrank.llm import packing, secret_scan, token_files, warc
from shelfrank.llm.conversations import ConversationRepair
from shelfrank.llm.decontamination import mark_contaminated
from shelfrank.llm.jaccard import JaccardJoin
from shelfrank.llm.line_dedup import drop_repeated_lines
from shelfrank.llm.manifest import concat_sibling_digests, write_manifest
from shelfrank.llm.page_labels import SpamRule, label_pages
from shelfrank.llm.quality import METRIC_COLUMNS, evaluate_quality
from shelfrank.llm.repeats import remove_repeated_substrings
from shelfrank.llm.surrogates import replace_personal_data
from shelfrank.llm.tables import open_table
from shelfrank.llm.tokenizing import TokenizerConfig
from shelfrank.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    evaluate_held_out_accuracy,
    classify_urls,
)
from shelfrank.sources.store import Scratch

SEQUENCE_TOKENS = 2048
SURROGATE_SECRET_CONF = "spark.shelfrank.surrogate.secret"
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and report each page's record metadata, payload size and digest."""
    folder = Scratch(spark).new_path("archives")
    warc.write_archives(open_table(spark, data_dir, "pages"), folder)
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    scan_result = warc.quarantine_gaps(
        warc.scan_archives(spark, folder)
        .withColumns(payload_cols)
        .drop("payload", "fields")
    )
    return warc.resolve_revisits(scan_result.records, payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE (end token id 0) and split them into pieces that fit a training sequence."""
    return packing.split_into_pieces(
        documents,
        TokenizerConfig.from_file("byte_bpe_50k.json", end_id=0),
        SEQUENCE_TOKENS,
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, and report each piece's checksum and position."""
    pieces = training_pieces(open_table(spark, data_dir, "documents"))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.8 on 5-word shingles."""
    return JaccardJoin(
        open_table(spark, data_dir, "documents").select("doc_id", "text")
    ).components()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, which ones, and whether any was re-parameterised."""
    marked = mark_contaminated(
        open_table(spark, data_dir, "documents"),
        open_table(spark, data_dir, "benchmark"),
    )
    return marked.select("doc_id", "contaminated", "item_ids", "reparameterised")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the base-rule matches, and the spans of all matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return secret_scan.scan_secrets(
        open_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(secret_scan.format_secret_spans(filter_secrets(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_secret_spans(col("secrets")).alias("spans"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogates keyed by `spark.shelfrank.surrogate.secret`."""
    documents = open_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(documents, spark.conf.get(SURROGATE_SECRET_CONF, None))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and report each document's position, length and checksum."""
    folder = Scratch(spark).new_path("tokens")
    tokenizer_config = TokenizerConfig.from_file("word_bpe_49k.json", end_id=2)
    token_files.write_token_files(
        open_table(spark, data_dir, "documents"), tokenizer_config, folder
    )
    return token_files.read_token_files(spark, folder).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, and return each document's remaining text with removal statistics.

    The digest covers the raw remaining bytes. In `text`, partially removed UTF-8 characters are replaced with U+FFFD.
    """
    return remove_repeated_substrings(
        open_table(spark, data_dir, "documents"), window=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("removed") > 0).alias("has_repeats"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it passes the filter, and its count of source boilerplate lines."""
    evaluated = evaluate_quality(open_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "n_lines_removed"
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to a model trained on `labelled_urls` (url, blocked)."""
    return classify_urls(
        pages.select("page_id", "url"), URL_RULES, UrlModel.fit(labelled_urls)
    ).drop("url")


def filter_page_urls(
    spark: SparkSession, data_dir: str, spam: SpamRule = SpamRule()
) -> DataFrame:
    """Classify each page's URL by `URL_RULES`, falling back to a tree model trained to predict spam pages from URLs."""
    pages = open_table(spark, data_dir, "pages")
    return url_verdicts(pages, label_pages(pages, spam))


def url_filter_accuracy(
    spark: SparkSession, data_dir: str, spam: SpamRule = SpamRule()
) -> DataFrame:
    """Report the URL model's precision and recall on held-out hosts, alongside constant-prediction baselines."""
    return evaluate_held_out_accuracy(
        label_pages(open_table(spark, data_dir, "pages"), spam)
    )


def manifest_audit(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Write a manifest of `original`, and report whether each document is present and unchanged in `copy`."""
    verification = write_manifest(
        original, Scratch(original.sparkSession).new_path("manifest")
    ).verify(copy)
    proof_digest = sha2(concat_sibling_digests(col("proof")), 256).alias("proof_sha256")
    return verification.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def manifest_proofs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents' Merkle manifest to `folder` (a scratch path by default), and return each inclusion proof."""
    documents = open_table(spark, data_dir, "documents")
    return write_manifest(
        documents, folder or Scratch(spark).new_path("manifest")
    ).prove()


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, and report line counts and a digest of each remaining text."""
    cleaned = drop_repeated_lines(open_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def conversation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors, and the cost, edits and digest of its minimum-cost repair."""
    return ConversationRepair(open_table(spark, data_dir, "conversations")).report()


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of all conversations after repair."""
    return ConversationRepair(open_table(spark, data_dir, "conversations")).repaired()
