"""Transform raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the previous stage's full output. Outputs are materialized as Parquet in the
shared directory, so losing an executor only reruns its tasks in the current stage. Each output is
deleted once the next is written, so at most two intermediate copies of the corpus exist at a time.

All stages except the last preserve their input columns, including extra ones. Empty input produces
empty output, and texts are never truncated to a length limit.
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct, when

from casewatch.functions.columns import quoted
from casewatch.llm import jaccard, mixing, packing, passages, quality
from casewatch.llm.encoding import get_tokenizer_path
from casewatch.llm.queries import END_OF_DOCUMENT, TRAINING_TOKENIZER, read_table
from casewatch.llm.tables import deduplicate_by_id, make_rolling_saver
from casewatch.session import build_session

log = logging.getLogger("casewatch.corpus_pipeline")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts.

    Only the text is evaluated, so duplicate rows and null IDs get no special handling.
    """
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Texts with no words are all retained. Rows are deduplicated by ID, and null IDs are dropped.
    """
    return _select_matching_columns(docs, jaccard.drop_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each repeated passage only in its lowest-ID document, dropping documents left empty.

    Null and empty input texts pass through. Rows are deduplicated by ID, and null IDs are dropped.
    """
    wrapped = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduplicated = passages.remove_repeated_passages(wrapped).filter(
        "removed_words = 0 OR text != ''"
    )
    n_chars = when(col("removed_words") > 0, length("text")).otherwise(
        col("row.n_chars")
    )
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return deduplicated.select(updated_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sample. Large sources may be downsampled and small ones upsampled.

    A null source is treated as its own source, and a null text counts as one token. Input rows are
    deduplicated by ID, and null IDs are dropped.
    """
    docs = deduplicate_by_id(docs)
    doc_sizes = mixing.compute_document_sizes(
        docs, get_tokenizer_path(TRAINING_TOKENIZER)
    )
    sampled_ids = mixing.sample_mixture(
        doc_sizes, mixing.plan_mixture(doc_sizes)
    ).select("doc_id")
    return _select_matching_columns(
        docs, docs.join(sampled_ids.hint("merge"), "doc_id")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed pieces with token IDs and positions. Null text is one end token."""
    pieces = packing.split_into_pieces(
        docs, get_tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT
    )
    return packing.pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data directory."""
    df = read_table(spark, sf_dir, "documents")
    save = make_rolling_saver()
    for name, stage in STAGES:
        df = save(stage(spark, df, sf_dir))
        if log.isEnabledFor(logging.INFO):
            log.info("%s gave %d rows", name, df.count())
    return df


def _select_matching_columns(docs: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(*map(quoted, docs.columns))


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session(), data_dir).write.parquet(output)
