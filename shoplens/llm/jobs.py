"""One (spark, source_dir) -> DataFrame job per corpus operator, over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import additive, bpe, byte_pairs, decision_list, decontamination, matrices, merkle, packing, repeated_bytes, repeated_windows, simhash, text_scores, whitening
from shoplens.llm import token_counts as counts
from shoplens.sources.snapshots import ensure_checkpoint_dir

QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint in hex and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of each document piece in training sequences of at most 1024 token ids."""
    pieces = packing.token_pieces(_table(spark, source_dir, "documents"), bpe.default_path())
    return packing.pack(pieces)


def _remainder(parts: int) -> Column:
    """Folds by id: the CRC-32 of the id as text, modulo ``parts``; a null id falls into none."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score of every document by a model that was fitted without the held-out fifth of the ids."""
    docs = _table(spark, source_dir, "documents")
    model = additive.fit_quality(docs, _table(spark, source_dir, "labels").where(_remainder(5) != 0))
    scored = docs.select(
        "doc_id",
        F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"),
        additive.scorer(model)("text").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the length, repetition and learned rules."""
    ensure_checkpoint_dir(spark)
    # Written out once: the texts are measured a single time for learning and for the result.
    statistics = decision_list.text_statistics(_table(spark, source_dir, "documents")).checkpoint(eager=True)
    rules = decision_list.learn(statistics, _table(spark, source_dir, "labels"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & decision_list.verdict(rules).isNull()).alias("kept"),
        decision_list.verdict(rules).alias("rule"),
    )


def first_occurrences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 13-word windows that a document with a smaller id has, as a digest."""
    kept = repeated_windows.drop_repeated_windows(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def unrepeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once, as a digest."""
    kept = repeated_bytes.drop_repeated_bytes(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of unigram tokens of every document, and their total score."""
    return counts.token_counts(_table(spark, source_dir, "documents"), bpe.default_path("piece_bpe_32k.model"))


def token_matrices(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as rows of a packed token-id matrix with segment ends and positions."""
    return matrices.packed_matrices(_table(spark, source_dir, "documents"), bpe.default_path())


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, verbatim or reworded, with the item."""
    return decontamination.benchmark_matches(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under a model that was learned without the held-out tenth of the ids."""
    scores = text_scores.score_texts(_table(spark, source_dir, "documents"), "crc32(cast(doc_id AS string)) % 10 != 0")
    held_out = F.coalesce(_remainder(10) == 0, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merkle root and proof of every document, checked against copies of which half have lost their line breaks."""
    docs = _table(spark, source_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(F.coalesce(_remainder(2) == 0, F.lit(False)), F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", merkle.leaf_digest([*fields, F.col("text")]).alias("leaf"), merkle.leaf_digest([*fields, altered]).alias("presented"))
    checked = merkle.proofs(merkle.build(leaves, "doc_id", "source", "leaf", "presented"))
    proof = F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256")
    return checked.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof, "folded_root", "verified")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every vector, and how well whitening worked."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("vector"))
    vectors = whitening.usable(vectors, "vector")
    model = whitening.fit(vectors, "vector", 32)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = whitening.identity_error(vectors, "vector", model)
    return whitening.whiten(vectors, "vec_id", "vector", model).select(
        F.col("id").alias("vec_id"), "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")
    )


def encoded_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every text's token ids, and of the bytes that these ids decode to."""
    ranks = byte_pairs.read_ranks(bpe.default_path("byte_bpe_multi_50k.tiktoken"))
    encoded = _table(spark, source_dir, "documents").select("doc_id", byte_pairs.encoder(ranks)("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoder(ranks)("ids"), 256).alias("decoded_sha256"),
    )
