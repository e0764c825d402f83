"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve their
input columns, regardless of column names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shelfrisk.llm.decontamination import drop_contaminated
from shelfrisk.llm.jaccard import drop_near_duplicates
from shelfrisk.llm.line_dedup import dedup_lines
from shelfrisk.llm.quality import score_quality
from shelfrisk.llm.queries import MIN_QUALITY, quality_model, training_pieces
from shelfrisk.session import build_session
from shelfrisk.sources.tables import load_table
from shelfrisk.sources.workspace import materialize, release, unique_name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in `sf_dir`.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null text is scored as empty.
    """
    score_col = unique_name("score")
    return (
        score_quality(docs, quality_model(spark, sf_dir), score_col)
        .filter(col(score_col) >= MIN_QUALITY)
        .drop(score_col)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines (keeping the first), recompute `n_chars`, and drop documents with no lines left.

    Documents that were already null or blank are kept. Duplicate rows count as one document and get the same result.
    """
    removed_count_col = unique_name("removed")
    is_unchanged = col(removed_count_col) == 0
    deduped_df = dedup_lines(docs, count_col=removed_count_col).filter(
        is_unchanged | col("text").rlike(r"[^ \t\r\n]")
    )
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return deduped_df.withColumn("n_chars", n_chars).drop(removed_count_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates at a Jaccard threshold of 0.8 on five-word shingles, keeping the lowest id per group.

    Rows that share an id are deduplicated to one. Rows with a null id or no words are kept.
    """
    return drop_near_duplicates(docs, words_per_shingle=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a `benchmark` item. Keep all others, including null texts and duplicates."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into training sequences and return the pieces with their token ids. Null text counts as empty."""
    return training_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(stage_input)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus for training."
    )
    parser.add_argument(
        "data_dir",
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "target", help="new folder for the pieces of the training sequences"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
