"""Shared helpers for document tables: document keys, result joins and bounded sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HASH_RANGE = 2**48


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_key() -> Column:
    """Build a ``document`` key that handles null and duplicate ids.

    Rows with the same id and text are the same document. Keys sort by id, null ids last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("document")


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it matches no lower-cased column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``document``, onto ``docs``.

    Result columns are null for unmatched documents and replace existing columns of the same name.
    """
    key_col = unused_column_name(docs, "own")
    result_col = unused_column_name(docs, "found")
    packed = results.select(F.struct("*").alias(result_col))
    joined = docs.withColumn(key_col, document_key()).join(
        packed, F.col(key_col) == F.col(result_col)["document"], "left"
    )
    new_cols = {
        name: F.col(result_col)[name] for name in results.columns if name != "document"
    }
    return joined.withColumns(new_cols).drop(key_col, result_col)


def word_hashes(lowered: Column) -> Column:
    """Tokenise lower-cased text into runs of letters and digits, and hash each token."""
    words = F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def oversampling_fraction(sample_size: int, row_count: int) -> float:
    """Return a sampling fraction that almost certainly yields at least ``sample_size`` rows.

    It yields about twice as many. Prefiltering by this fraction keeps the total task output from
    growing with the number of tasks.
    """
    return (2 * sample_size + 100) / max(row_count, 1)


def is_sampled(sample_hash: Column, fraction: Column | float) -> Column:
    """Return whether ``sample_hash`` falls within the sampled ``fraction`` of the hash range."""
    return F.pmod(sample_hash, F.lit(_HASH_RANGE)) < fraction * _HASH_RANGE


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``key``, independently of partitioning."""
    sample_hash = F.xxhash64(key, F.lit("sample"))
    return (
        df.filter(is_sampled(sample_hash, oversampling_fraction(max_rows, df.count())))
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for up to ``max_rows`` labelled docs.

    Labels with a null id or value are ignored. If an id has conflicting labels, true is used.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = F.broadcast(bounded_sample(valid_labels, "doc_id", max_rows))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
