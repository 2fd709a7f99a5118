"""Jobs that run each operator with production settings on a directory of ``<table>.parquet`` files.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding). Where an operator outputs texts or token ids, the job reports digests.
"""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.scalars import double_literal
from hoopmart.llm.embedding_dedup import cluster_embeddings
from hoopmart.llm.html_extraction import (
    MAX_TRAINING_PAGES,
    extract_main_text,
    fit_extractor,
)
from hoopmart.llm.mixing import MixConfig, count_copies
from hoopmart.llm.packing import split_into_chunks, pack_chunks
from hoopmart.llm.page_layouts import generate_labelled_pages
from hoopmart.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    QualityModel,
    fit_quality_model,
    quality_score,
)
from hoopmart.llm.quality_rules import BASE_POLICY, apply_policy, rule_ledger
from hoopmart.llm.simhash import cluster_by_simhash
from hoopmart.llm.substring_dedup import remove_duplicate_substrings
from hoopmart.llm.texts import WHITESPACE_CHARS
from hoopmart.llm.token_files import read_token_files, write_token_files
from hoopmart.llm.tokens import resolve_tokenizer_path
from hoopmart.llm.url_filter import apply_url_rules, create_rules_df
from hoopmart.runtime import repartition_if_small
from hoopmart.sources.store import Store

PACKING_TOKENIZER = "word_bpe_49k.json"
ARCHIVE_TOKENIZER = "byte_bpe_50k.json"
ARROW_BATCH_SIZE = "4m"
DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1))
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Prepare a DataFrame of texts for expensive per-row processing.

    Small inputs are repartitioned across all cores. Also caps the session's Arrow batch size at a few megabytes,
    unless a limit is already set, because each task holds several copies of a batch outside the JVM heap.
    """
    conf = df.sparkSession.conf
    conf.set(
        _ARROW_BATCH_CONFIG_KEY, conf.get(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_SIZE)
    )
    return repartition_if_small(df)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the tables in ``data_dir``, holding out a quarter of the labels for evaluation."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        f"NOT ({_IS_HELD_OUT})"
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels_df)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position and token id checksum."""
    chunks_df = split_into_chunks(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return pack_chunks(
        chunks_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched. Unmatched URLs are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using a model trained on the built-in labelled layouts."""
    model = fit_extractor(generate_labelled_pages(spark, MAX_TRAINING_PAGES))
    extracted_df = extract_main_text(
        prepare_for_udf(read_table(spark, data_dir, "pages")), model
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back to report each one's position, length and checksum."""
    tokenizer_path = resolve_tokenizer_path(ARCHIVE_TOKENIZER, tokenizer_dir)
    token_files = write_token_files(
        _read_documents(spark, data_dir), tokenizer_path, output_dir
    )
    return read_token_files(spark, token_files).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    score_col = quality_score(spark, train_quality_model(spark, data_dir)).alias(
        "score"
    )
    scored_df = _read_documents(spark, data_dir).select("doc_id", score_col)
    return scored_df.selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {double_literal(QUALITY_THRESHOLD)}) AS predicted",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its cluster, and whether deduplication keeps it."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def rule_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the rule ledger and evaluate each document against the base and current policies."""
    ledger_df = Store(spark, output_dir).replace(
        "rule_ledger", rule_ledger(_read_documents(spark, data_dir))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_policy(ledger_df).selectExpr(
        "doc_id",
        *metric_cols,
        f"{BASE_POLICY.rejects} AS base_failed",
        "kept",
        "failures",
        "policy_version",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report removed word counts and remaining-text digests."""
    normalized_text_expr = (
        f"trim(regexp_replace(coalesce(text, ''), r'[{WHITESPACE_CHARS}]+', ' '))"
    )
    deduped_df = remove_duplicate_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_expr}, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling through 5, 2, 1 and at most three repeats."""
    return count_copies(
        _read_documents(spark, data_dir), DEFAULT_MIX_CONFIG
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint over 3-word shingles and its cluster at Hamming distance <= 3."""
    return cluster_by_simhash(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_udf(read_table(spark, data_dir, "documents"))
