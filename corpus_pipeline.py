"""Five-stage pipeline from raw documents to training sequences. Each stage writes a table.

A stage takes the session, the previous stage's output and the corpus directory. All but the last
preserve their input columns, regardless of column names. Every stage accepts empty input, null ids
and duplicate rows; see the underlying operator for how they are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.corpus import read_corpus_table
from stallbook.llm.decontamination import drop_contaminated
from stallbook.llm.language import UNDETERMINED, fit_languages, identify_languages
from stallbook.llm.lines import deduplicate_lines
from stallbook.llm.near_duplicates import drop_near_duplicates
from stallbook.llm.packing import pack_documents, resolve_tokenizer_path
from stallbook.llm.queries import END_ID, TOKENIZER
from stallbook.session import build_session, release_scratch, scratch_tables

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``MIN_LANGUAGE_SCORE``.

    The model is fitted on the ``lang`` labels of ``docs``, but predicts from the text alone. Texts
    that are null or contain no letters are dropped. If no document is labelled, all are dropped.
    """
    predictions = identify_languages(_with_row_struct(docs), fit_languages(docs))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_known).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars``.

    Documents left blank are dropped. Documents that were already null or blank are kept unchanged.
    """
    wrapped_docs = _with_row_struct(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    cleaned = deduplicate_lines(wrapped_docs)
    cleaned = cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"(?U)\S"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return cleaned.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose 5-word shingles are at least 80% similar.

    The document with the smallest id in each cluster is kept. Texts without words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids.

    A null text is encoded as a single end token.
    """
    segments = pack_documents(docs, resolve_tokenizer_path(TOKENIZER), END_ID)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Intermediate tables stay in the shared scratch directory until the tokens have been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as write_scratch:
        for _, stage in filter_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Pack the corpus in one folder into another."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    try:
        run(spark, args.corpus).write.parquet(args.output)
    finally:
        release_scratch(spark)


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, and nest all columns in ``row`` to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
