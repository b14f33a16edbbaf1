"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the previous stage's output. Outputs are written to Parquet and read back to
truncate lineage, so losing an executor only recomputes part of one stage. All stages except the
last return input rows unmodified, whatever their schema. Empty input produces empty output.

    spark-submit --py-files tenderlens.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tenderlens import folders
from tenderlens.llm import importance, mixing, pieces, repetition, simhash
from tenderlens.llm.frames import filter_preserving_columns
from tenderlens.llm.queries import SOURCE_WEIGHT_CYCLE, default_tokenizer, read_table
from tenderlens.scratch import new_scratch_dir
from tenderlens.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter by importance resampling against ``labels``; keep all rows if none is labelled."""
    labels = read_table(spark, data_dir, "labels")
    return filter_preserving_columns(
        docs, lambda df: importance.classify_quality(df, labels).filter("kept")
    )


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep rows that pass the repetition rules. Null, empty and very short texts are dropped."""
    return filter_preserving_columns(
        docs, lambda df: repetition.measure_repetition(df).filter("kept")
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each row zero to three times.

    Source weights cycle through 1, 2 and 3. Rows with no source are grouped as the last source.
    """
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    return filter_preserving_columns(docs, lambda df: mixing.mix_sources(df, weights))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise ``text`` into ``ids``, ``n_tokens`` and ``round_trip``. Null text has no ids."""
    return pieces.encode(docs, default_tokenizer()).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_unrepetitive),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the final output.

    Each stage writes to a new attempt directory under ``output_dir/<stage name>``; ``output_dir``
    defaults to a scratch directory. Completed stages are skipped, so an interrupted run can be
    resumed. Existing output is never overwritten.
    """
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        attempts = len(folders.find(spark, stage_dir, "attempt-*"))
        if not folders.exists(spark, f"{stage_dir}/attempt-{attempts}/_SUCCESS"):
            attempts += 1
            stage(spark, docs, data_dir).write.parquet(
                f"{stage_dir}/attempt-{attempts}"
            )
        docs = spark.read.parquet(f"{stage_dir}/attempt-{attempts}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="gets one Parquet folder per stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
