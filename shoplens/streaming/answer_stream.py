"""Answering shopper questions as they arrive, each query_id exactly once.

Every micro-batch keeps only questions whose query_id has no answer from an
earlier batch, retrieves against the stored chunk vectors, completes one
prompt per question and lands the answers in the batch's own folder. A
replayed batch rewrites its own folder and is compared only with earlier
batches, so a restart neither drops nor repeats a query_id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.plans.search import answer_questions, embed_questions, retrieve_items
from shoplens.streaming.landing import land_batch, read_landed

ANSWER_SCHEMA = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("response", T.StringType())])


def answer_batch_handler(chunk_vectors: Callable[[], DataFrame], captions: DataFrame, answers_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        questions = batch.select("query_id", "question").dropDuplicates(["query_id"])
        if batch_id > 0:
            done = read_landed(spark, answers_dir, ANSWER_SCHEMA, before=batch_id).select("query_id")
            questions = questions.join(done, "query_id", "left_anti")
        questions = questions.persist()
        try:
            hits = retrieve_items(embed_questions(questions), chunk_vectors(), captions)
            land_batch(answer_questions(questions, hits), answers_dir, batch_id)
        finally:
            questions.unpersist()

    return handle


def run_answer_stream(
    questions: DataFrame,
    chunk_vectors: Callable[[], DataFrame],
    captions: DataFrame,
    work_dir: str,
    available_now: bool = True,
):
    """Start the stream; answers accumulate under ``<work_dir>/answers``."""
    writer = (
        questions.writeStream.foreachBatch(answer_batch_handler(chunk_vectors, captions, f"{work_dir}/answers"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_answers(spark, work_dir: str) -> DataFrame:
    return read_landed(spark, f"{work_dir}/answers", ANSWER_SCHEMA)
