"""Queries that run each operator on the full tables of a data directory with production settings.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
Queries that train a model exclude one fold of the documents from training and flag it as
``held_out``, so accuracy can be measured directly on the query output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.corpus import read_corpus_table
from stallbook.llm.decontamination import mark_contamination
from stallbook.llm.embeddings import link_embeddings
from stallbook.llm.language import fit_languages, identify_languages
from stallbook.llm.licences import scan_licences
from stallbook.llm.lines import deduplicate_lines
from stallbook.llm.near_duplicates import mark_near_duplicates
from stallbook.llm.packing import pack_documents, resolve_tokenizer_path
from stallbook.llm.quality import fit_quality, score_quality
from stallbook.llm.toxicity import fit_toxicity, score_toxicity
from stallbook.llm.urls import ALLOW, BLOCK, filter_urls

TOKENIZER, END_ID = "word_bpe_49k.json", 1

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document names or quotes, along with the best match."""
    return scan_licences(_read_documents(spark, data_dir)).select(
        "doc_id", "licence", "dice", "licences"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), rules).drop("url")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.85 on 3-word shingles."""
    marked = mark_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    cleaned = deduplicate_lines(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "removed_lines", "text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate toxic passages, training on 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    scored = score_toxicity(
        docs, fit_toxicity(docs, _read_labels(spark, data_dir, "toxic", ~held_out))
    )
    return scored.select("doc_id", held_out, "score", _predicted_label(0.5), "passages")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    docs = _read_documents(spark, data_dir)
    chunks = pack_documents(
        docs, tokenizer_path or resolve_tokenizer_path(TOKENIZER), END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 75% of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    scored = score_quality(
        docs, fit_quality(docs, _read_labels(spark, data_dir, "quality", ~held_out))
    )
    return scored.select("doc_id", held_out, "score", _predicted_label(0.7))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and group at a cosine similarity of at least 0.9."""
    return link_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark passages, with the matching items and positions."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    marked = mark_contamination(_read_documents(spark, data_dir), benchmark)
    return marked.select("doc_id", "contaminated", "overlaps")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_labels(
    spark: SparkSession, data_dir: str, label_col: str, condition: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(condition)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _in_fold(fold: int, of: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
