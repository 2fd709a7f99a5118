"""From raw documents to packed training sequences: filter, deduplicate twice, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. To publish the result to a store:

    spark-submit corpus_pipeline.py TABLES STORE
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm.mixing import mix_documents
from hoopmart.llm.packing import split_into_chunks, pack_chunks
from hoopmart.llm.quality_classifier import drop_low_quality
from hoopmart.llm.queries import (
    DEFAULT_MIX_CONFIG,
    PACKING_TOKENIZER,
    train_quality_model,
    prepare_for_udf,
    read_table,
)
from hoopmart.llm.simhash import drop_near_duplicates
from hoopmart.llm.substring_dedup import remove_duplicate_substrings
from hoopmart.llm.tokens import resolve_tokenizer_path
from hoopmart.runtime import materialize_as_table, session_builder, staging
from hoopmart.sources.store import Store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``. Drop texts with no words."""
    return drop_low_quality(prepare_for_udf(docs), train_quality_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to exactly one row per SimHash cluster, keeping the lowest ``doc_id``."""
    return drop_near_duplicates(prepare_for_udf(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document and recompute ``n_chars``. Drop rows that lose all their words."""
    deduped_df = remove_duplicate_substrings(
        prepare_for_udf(docs).select(
            "doc_id", "text", F.struct("*").dropFields("text").alias("others")
        )
    )
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        char_count = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, char_count).otherwise(
            columns["n_chars"]
        )
    remaining_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return remaining_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights. Copies keep their ``doc_id``."""
    return mix_documents(prepare_for_udf(docs), DEFAULT_MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunks of every row, including copies, with their token ``ids``, checksum and sequence position."""
    packed_df = pack_chunks(
        split_into_chunks(
            prepare_for_udf(docs), resolve_tokenizer_path(PACKING_TOKENIZER)
        )
    )
    return packed_df.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet.

    The tables are written to the shared scratch space. Intermediate tables are deleted at the end.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with staging(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_as_table(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("store", help="the folder to publish the packed pieces to")
    options = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    Store(spark, options.store).replace("pieces", run(spark, options.tables))


if __name__ == "__main__":
    main()
