"""Queries that run each operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, crc32

from casewatch.llm import mixing, packing, quality
from casewatch.llm.encoding import get_tokenizer_path
from casewatch.llm.html_text import extract_main_text
from casewatch.llm.jaccard import compute_similarity_classes
from casewatch.llm.language import fit_language_model, identify_languages
from casewatch.llm.passages import remove_repeated_passages
from casewatch.llm.scoring import score_texts
from casewatch.llm.search import quantise, top_k_search
from casewatch.llm.tables import saved
from casewatch.llm.token_counts import count_tokens

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, excluding itself."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a more balanced source mixture with a token budget equal to the corpus size."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = mixing.compute_document_sizes(
        documents, get_tokenizer_path(TRAINING_TOKENIZER)
    )
    return mixing.sample_mixture(doc_sizes, mixing.plan_mixture(doc_sizes))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(
        documents, get_tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context limit."""
    documents = read_table(spark, data_dir, "documents")
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return count_tokens(documents, get_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a labelled 80% split."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "familiarity",
        "rejected",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and result under the current policy.

    For a document rejected by exactly one rule, ``decisive_docs`` is the number of documents
    rejected by that rule alone.
    """
    metrics = saved(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    ablations = quality.compute_rule_ablations(metrics).withColumn(
        "rejected_by", array("rule")
    )
    results = quality.apply_policy(metrics).join(
        broadcast(ablations), "rejected_by", "left"
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
        "rejected_by",
        "decisive_docs",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and link count (word 5-grams, threshold 0.8)."""
    return compute_similarity_classes(read_table(spark, data_dir, "documents"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    documents = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(documents.select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    return score_texts(
        read_table(spark, data_dir, "documents"), ~_in_fold(2, of=7)
    ).scores


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
