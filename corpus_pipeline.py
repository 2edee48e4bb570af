"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns the same
columns; the last returns the place of every document piece in the training
sequences. Between stages the documents are written as Parquet to the shared folder
of the session, so a stage reads its input once and survives lost executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import additive, bpe, decontamination, packing, repeated_bytes, simhash
from shoplens.llm.jobs import QUALITY_THRESHOLD
from shoplens.sources.snapshots import ensure_checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = additive.fit_quality(docs, labels)
    return docs.where(additive.scorer(model)(F.col("text")) >= QUALITY_THRESHOLD)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The smallest id of every group of near copies."""
    return simhash.drop_near_duplicates(docs)


# Fifty words of four letters and a space each.
PASSAGE_BYTES = 250


def unrepeated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of about fifty words that occur more than once."""
    return repeated_bytes.without_repeated_bytes(docs, length=PASSAGE_BYTES, lead=60).withColumn("n_chars", F.length("text").cast("long"))


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document piece in sequences of 1024 token ids."""
    return packing.pack(packing.token_pieces(docs, bpe.default_path()))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each),
    ("repeated passages", unrepeated_texts),
    ("benchmark decontamination", clean_of_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the result of the last."""
    sf_dir = sf_dir.rstrip("/")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
