"""Run each corpus operator with its production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm import importance, mixing, neighbours, pieces, repetition, simhash
from tenderlens.llm.main_text import BlockClassifier, extract_main_text
from tenderlens.llm.piece_model import PieceModel
from tenderlens.llm.suffix_tree import LanguageModel
from tenderlens.llm.toxicity import ToxicityModel
from tenderlens.sources import datasets

SOURCE_WEIGHT_CYCLE = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(datasets.path(data_dir, name))


def default_tokenizer() -> pieces.PieceTokenizer:
    return pieces.PieceTokenizer(PieceModel.read())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repetition_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filters."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repetition.measure_repetition(docs).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling counts, with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents selected by importance resampling towards those labelled good."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classified_docs = importance.classify_quality(docs, labels)
    return classified_docs.select("doc_id", "kept", "log_weight", "gumbel_key")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, default_tokenizer()).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(5), "text"
    )
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out(5))
    )
    return model.score(docs).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages"), BlockClassifier.default()
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained with 10% held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(10), "text"
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"), with_scores=True)
    return model.train_scores.unionByName(model.score(docs.filter("held_out")))


def _is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first fold. Null ids are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(0).alias("held_out")
