"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.

All stages run on the same executors, whose heap stays at its peak size after near-duplicate detection. To
leave memory for the Python workers, each stage lowers the session's Arrow batch size limit (in bytes).
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import ARROW_BATCH_BYTES_KEY, limit_arrow_batch_size
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.packing import assemble_sequences, pack_pieces
from tillhouse.llm.quality import drop_low_quality, train_quality_network
from tillhouse.llm.queries import read_table, build_token_chunks
from tillhouse.llm.secrets import redact_secrets
from tillhouse.session import build_session
from tillhouse.storage.scratch import discard_materialized, materialize

# Caching token ids for this many words takes 25 MB per Python worker.
_WORD_CACHE_SIZE = 1 << 19


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null text is scored as empty text, and duplicate rows get the same prediction. Without labels, all rows are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_low_quality(
        docs, train_quality_network(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Identical rows are deduplicated. Documents with no words never count as duplicates and are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. All rows are kept, and null text is unchanged."""
    limit_arrow_batch_size(spark)
    return redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    limit_arrow_batch_size(spark)
    return pack_pieces(build_token_chunks(docs, remembered_words=_WORD_CACHE_SIZE))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory.

    The session's original Arrow batch size limit is restored afterwards.
    """
    docs = read_table(spark, sf_dir, "documents")
    original_batch_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    try:
        for stage_index, (_, stage) in enumerate(STAGES):
            input_df, docs = docs, materialize(stage(spark, docs, sf_dir))
            if stage_index:
                discard_materialized(input_df)
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, original_batch_limit)
    return docs


def main() -> None:
    """Run the pipeline and write one row per padded training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument("--pad-id", type=int, default=0)
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus), args.pad_id).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
