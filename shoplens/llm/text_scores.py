"""Probability of whole texts under a language model learned from the corpus.

A text is a sequence of words and one end. Each word is predicted bit by bit from the words
before it, by a mix of contexts that were counted over all running training texts. The mix covers
frequent words one by one and all others together. These share their part by exact
word counts, and what absolute discounting takes from the counts goes to a spelling model, also of
mixed bit predictions, so unseen words get a probability that fits how they are written. While
a text is read, the model adapts to it: contexts that predict it well gain weight, and what followed
the last word earlier in the same text, and which words the text has had, is mixed in, the more
the longer the text is. Probabilities of all words add up to one at most.

The most frequent words, a fixed number, are sent to the tasks that read the texts; they
make up most of any text. Rarer words find their counts by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import bit_mixing, word_mixing
from shoplens.llm.bit_mixing import Evidence, Mixer
from shoplens.llm.word_mixing import NextWords, WordCodes
from shoplens.llm.words import WordHashes, sequence_hashes
from shoplens.sources.snapshots import ensure_checkpoint_dir

# No word has a line end in it, so it can stand for the end of a text.
END_OF_TEXT = b"\n"
# Words that are spelled at once; few enough for their bits to stay in a processor's cache.
STEP = 1_000
# Texts that are read side by side.
GROUP = 500
# Words that are predicted one by one from the words before them, and slots for what follows a context, at most.
CODED, SLOTS = 50_000, 1 << 22
RESULT = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
PARTS = "row long, hash long, n long, doc_id long, n_tokens long, n_bytes long, known long, base double, score double, own array<double>, left array<double>"


def _hash(word: bytes) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(word)).astype(np.int64))


def _hashed(texts: pd.Series, memory: WordHashes) -> Iterator[list[np.ndarray]]:
    """The words of each text and its end, as hashes, for a group of texts at a time."""
    for at in range(0, len(texts), GROUP):
        yield [memory.of([*(text or b"").lower().split(), END_OF_TEXT]) for text in texts.iloc[at : at + GROUP]]


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts ``keys``, where each different key starts in it, and how often each key came before its place."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(keys)])
    before = np.empty(len(keys), np.int64)
    before[order] = np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))
    return order, starts, before


def recalled(words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the text so far says about each of its ``words`` (hashes), and the weight left to the corpus.

    ``before`` tells how often each word came earlier in the text. Both memories, of words and of
    what followed the last word, gain weight with the evidence that they have.
    """
    place = np.arange(len(words))
    pairs = np.r_[0, _grouped(sequence_hashes(words, 2))[2]]
    follows = np.r_[0, before[:-1]]
    by_pair, by_word = 0.5 * follows / (follows + 10), 0.2 * place / (place + 20)
    own = by_pair * pairs / np.maximum(follows, 1) + (1 - by_pair) * by_word * before / np.maximum(place, 1)
    return own, (1 - by_pair) * (1 - by_word)


def _by_word(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values`` dealt out in parts of ``counts`` values; None for empty parts."""
    parts, some = np.full(len(counts), None, object), np.flatnonzero(counts)
    for word, end in zip(some.tolist(), np.cumsum(counts[some]).tolist()):
        parts[word] = values[end - counts[word] : end]
    return parts


def vocabulary(texts: DataFrame, held: int = 1_000_000) -> DataFrame:
    """``(hash, word, n)`` for every word of ``texts`` (text, learn); ``n`` counts texts to learn from only."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(found: Counter) -> pd.DataFrame:
            return pd.DataFrame({"hash": [_hash(w) for w in found], "word": list(found), "n": list(found.values())})

        found: Counter = Counter()
        for batch in batches:
            for text, learn in zip(batch["text"], batch["learn"]):
                words = [*(text or b"").lower().split(), END_OF_TEXT]
                found.update(words if learn else dict.fromkeys(words, 0))
                if len(found) >= held:
                    yield rows(found)
                    found = Counter()
        yield rows(found)

    return texts.mapInPandas(count, "hash long, word binary, n long").groupBy("hash").agg(F.first("word").alias("word"), F.sum("n").alias("n"))


def _summed(frame: DataFrame) -> dict[int, np.ndarray]:
    """Sums of the arrays in ``values`` by ``part``; there are as many parts as the model has, whatever the corpus."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in batch.itertuples(index=False):
                sums[part] = sums.get(part, 0) + np.frombuffer(values, np.float32)
        for part, values in sums.items():
            yield pd.DataFrame({"part": [part], "values": [values.astype(np.float32).tobytes()]})

    rows = frame.repartition("part").mapInPandas(add, "part int, values binary").toLocalIterator()
    return {r["part"]: np.frombuffer(r["values"], np.float32) for r in rows}


def spelling_model(words: DataFrame) -> tuple[Evidence, Mixer]:
    """What contexts predict, by all learned words, each counted once, and the mixer that fits them.

    Partitions refine a mixer each, in online steps over all their words; the weights are averaged.
    """
    spark = words.sparkSession
    learned = words.where("n > 0").select("word")
    parts = 16

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(bit_mixing.ORDERS), bit_mixing.SLOTS, 2), np.float32)
        for batch in batches:
            if len(batch):
                total += bit_mixing.count_bits(batch["word"].tolist())
        for part, values in enumerate(np.split(total.ravel(), parts)):
            yield pd.DataFrame({"part": [part], "values": [values.tobytes()]})

    found = _summed(learned.mapInPandas(count, "part int, values binary"))
    size = len(bit_mixing.ORDERS) * bit_mixing.SLOTS * 2 // parts
    counts = np.concatenate([found.get(p, np.zeros(size, np.float32)) for p in range(parts)])
    counts = counts.reshape(len(bit_mixing.ORDERS), bit_mixing.SLOTS, 2)
    sent = spark.sparkContext.broadcast(Evidence.of(counts, own=1))

    def refine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer, steps = Mixer.fresh(), 0
        for batch in batches:
            for at in range(0, len(batch), STEP):
                mixer.learn(sent.value, batch["word"].tolist()[at : at + STEP])
                steps += 1
        if steps:
            values = np.concatenate([[steps], steps * mixer.weights.ravel(), mixer.seen.ravel()]).astype(np.float32)
            yield pd.DataFrame({"part": [0], "values": [values.tobytes()]})

    fitted, mixer = _summed(learned.mapInPandas(refine, "part int, values binary")), Mixer.fresh()
    if fitted:
        steps, weights, seen = np.split(fitted[0].astype(np.float64), [1, 1 + mixer.weights.size])
        mixer = Mixer((weights / steps).reshape(mixer.weights.shape), seen.reshape(mixer.seen.shape))
    return Evidence.of(counts), mixer


def next_words(texts: DataFrame, hashes: np.ndarray, counts: np.ndarray, others: int) -> NextWords:
    """What follows the last words in ``texts`` (text), for the words with ``hashes``, which occur ``counts`` times.

    ``others`` is how often all other words occur.
    """
    codes = WordCodes.of(hashes, counts, others)
    slots, parts = min(1 << max(int(counts.sum() + others).bit_length(), 10), SLOTS), 64
    sent = texts.sparkSession.sparkContext.broadcast(codes)
    # Half-precision numbers hold counts of up to four million per partition in these units.
    unit = np.float32(64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, memory = np.zeros((2, slots, 2), np.float32), WordHashes()
        for batch in batches:
            for group in _hashed(batch["text"], memory):
                word_mixing.count_bits(sent.value, group, table)
        for part, values in enumerate(np.split(table.reshape(-1), parts)):
            yield pd.DataFrame({"part": [part], "values": [np.minimum(values / unit, 65504).astype(np.float16).tobytes()]})

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in batch.itertuples(index=False):
                sums[part] = sums.get(part, 0) + np.frombuffer(values, np.float16).astype(np.float32)
        for part, values in sums.items():
            yield pd.DataFrame({"part": [part], "values": [word_mixing.log_odds(values.reshape(-1, 2) * unit).tobytes()]})

    kind = "part int, values binary"
    found = {r["part"]: r["values"] for r in texts.mapInPandas(count, kind).repartition("part").mapInPandas(predict, kind).collect()}
    odds = b"".join(found.get(part, bytes(2 * slots // parts)) for part in range(parts))
    return NextWords(codes, np.frombuffer(odds, np.int8).reshape(2, slots))


def score_texts(docs: DataFrame, learn: str, id_col: str = "doc_id", text_col: str = "text", frequent: int = 50_000) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte)`` for every row of ``docs``.

    ``learn`` is a SQL condition on ``docs``: the rows to learn from. Capitals A-Z count as
    small letters. ``score`` is the log10 probability of the text's words and end, each
    given the words before it, ``base_score`` that of a word count with 0.1 added. ``bits_per_byte``
    spreads ``score`` over the text's bytes. Null and empty texts have the end alone. Ids may be
    null or repeated. ``frequent`` words are looked up inside the tasks; it changes no result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    chosen = F.coalesce(F.expr(learn), F.lit(False)).alias("learn")
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), chosen)
    words = vocabulary(texts).checkpoint(eager=True)
    total, distinct, once, twice = words.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    total, discount = total or 0, min((once + 1) / (once + 2 * twice + 2), 0.9)
    model = spark.sparkContext.broadcast(spelling_model(words))

    @F.pandas_udf("base double, score double")
    def chances(word: pd.Series, n: pd.Series) -> pd.DataFrame:
        evidence, mixer = model.value
        given, listed = n.to_numpy(np.float64), word.tolist()
        spelled = [mixer.log10(evidence, listed[at : at + STEP]) for at in range(0, len(listed), STEP)]
        spelled = 10 ** np.concatenate([*spelled, np.empty(0)])
        own = np.maximum(given - discount, 0) / total if total else 0
        rest = discount * distinct / total if total else 1
        base = np.log10((given + 0.1) / (total + 0.1 * (distinct + 1)))
        return pd.DataFrame({"base": base, "score": np.log10(np.maximum(own + rest * spelled, 1e-300))})

    # A fixed number of words, so they can be sent to every task.
    top = words.orderBy(F.col("n").desc(), "hash").limit(max(frequent, CODED)).select("hash", "n", chances("word", "n").alias("c"))
    top = top.select("hash", "n", (F.col("n") > 0).cast("long").alias("known"), "c.*").toPandas()
    if top.empty:
        return spark.createDataFrame([], RESULT)
    top["score"] = 10 ** top["score"]
    # Words that occur once stay with the others, as an example of words that are rare or new.
    coded = top[:CODED].query("n > 1")
    others = max(1 - coded["score"].sum(), 1e-6)
    last_n, last_hash = (int(coded[c].iloc[-1]) if len(coded) else None for c in ("n", "hash"))
    is_coded = F.coalesce((F.col("n") > last_n) | ((F.col("n") == last_n) & (F.col("hash") <= last_hash)), F.lit(False))
    hashes, counts = coded["hash"].to_numpy(np.int64).view(np.uint64), coded["n"].to_numpy(np.int64)
    following = spark.sparkContext.broadcast(next_words(texts.where("learn").select("text"), hashes, counts, total - int(counts.sum())))

    # From here on, a score is the word's share of the chance of its code.
    share = F.when(is_coded, 0.0).otherwise(F.col("c.score") - float(np.log10(others))).alias("score")
    scored = words.select("hash", "n", chances("word", "n").alias("c")).select("hash", (F.col("n") > 0).cast("long").alias("known"), "c.base", share)
    top["score"] = np.where(top.index < len(coded), 1, top["score"] / others)
    top = top[:frequent].drop(columns="n")
    top["hash"] = top["hash"].to_numpy(np.int64).view(np.uint64)
    sent = spark.sparkContext.broadcast([column.to_numpy() for _, column in top.sort_values("hash").items()])

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, known, base, chance = sent.value
        columns = [c.split()[0] for c in PARTS.split(", ")]
        memory, row = WordHashes(), TaskContext.get().partitionId() << 40
        for batch in batches:
            sums, rest = [], []
            texts = ((words, code) for group in _hashed(batch["text"], memory) for words, code in zip(group, following.value.log10(group)))
            for doc_id, text, (words, code) in zip(batch["doc_id"], batch["text"], texts):
                order, starts, before = _grouped(words)
                found, n = words[order[starts]], np.diff(starts, append=len(words))
                at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                hit = hashes[at] == found
                own, left = recalled(words, before)
                own, left = own[order], (left * 10 ** code.astype(np.float64))[order]
                # A rare word's first place has its share of the code's chance as a factor, which the join brings.
                corpus, again = np.repeat(np.where(hit, chance[at], 1), n), np.repeat(~hit, n)
                again[starts] = False
                at, times = at[hit], n[hit]
                score = np.log10(own + left * corpus)[~again].sum()
                sums.append((row, doc_id, len(words), len(text or b""), times @ known[at], times @ base[at], score))
                # At its other places that share belongs to one part of a sum, so both parts go along.
                repeats = [_by_word(values[again], n[~hit] - 1) for values in (own, left)]
                rest.append((np.full((~hit).sum(), row), found[~hit].view(np.int64), n[~hit], *repeats))
                row += 1
            frame = pd.DataFrame(sums, columns=["row", "doc_id", "n_tokens", "n_bytes", "known", "base", "score"])
            # Its own number as the hash deals these rows out evenly; they carry no word.
            yield frame.assign(hash=frame["row"], n=0, own=None, left=None).astype({"doc_id": "Int64"})[columns]
            rare = dict(zip(["row", "hash", "n", "own", "left"], map(np.concatenate, zip(*rest))))
            yield pd.DataFrame(rare).reindex(columns=columns).astype({c: "Int64" for c in columns[3:7]})

    parts = texts.select("doc_id", "text").mapInPandas(look_up, PARTS).alias("p").join(scored.alias("w"), "hash", "left")
    with_rest = lambda name, n: F.sum(F.coalesce(f"p.{name}", F.lit(0)) + F.coalesce(n * F.col(f"w.{name}"), F.lit(0)))
    repeats = F.zip_with("p.own", "p.left", lambda own, left: F.log10(own + left * F.pow(F.lit(10.0), "w.score")))
    repeats = F.coalesce(F.aggregate(repeats, F.lit(0.0), lambda total, value: total + value), F.lit(0.0))
    summed = parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        with_rest("known", F.col("n")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        with_rest("base", F.col("n")).alias("base_score"),
        (with_rest("score", F.signum("n")) + F.sum(repeats)).alias("score"),
        F.max("n_bytes").alias("n_bytes"),
    )
    per_byte = F.try_divide(-F.col("score") * float(np.log2(10)), F.col("n_bytes")).alias("bits_per_byte")
    return summed.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", per_byte)
