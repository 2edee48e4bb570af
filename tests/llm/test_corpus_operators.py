"""Corpus operators against plain versions of themselves, on small invented texts with odd rows."""

from __future__ import annotations

import math
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import additive, bpe, decision_list, decontamination, matrices, packing
from shoplens.llm import repeated_bytes, repeated_windows, simhash, text_scores, token_counts, word_mixing

SCHEMA = "doc_id long, text string, bits string, row string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    phrases = [" ".join(draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(draw.randint(5, 25))) for _ in range(8)]
    texts = [" ".join(draw.choice([*phrases, f"word{draw.randint(0, 99)}\n"]) for _ in range(draw.randint(1, 9))) for _ in range(50)]
    # Made up for the test: null, empty, blank, short, repeated, long and non-ASCII texts.
    texts += [None, "", " \t\n", "one", texts[0], texts[0], "x " * 5000, "größe 日本語 🎉 " * 30]
    ids = [*range(len(texts) - 1), None]
    return [*zip(ids, texts), (0, texts[0])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last two columns have names that operators use themselves.
    return spark.createDataFrame([(i, t, "b", "r") for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_windows(docs, rows, empty):
    width, first, want = 5, {}, Counter()
    words = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in words:
        for k in range(len(w) - width + 1):
            if i is not None:
                first[tuple(w[k : k + width])] = min(first.get(tuple(w[k : k + width]), i), i)
    for i, w in words:
        gone = {k + j for k in range(len(w) - width + 1) for j in range(width) if i is not None and first[tuple(w[k : k + width])] < i}
        want[i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    assert Counter(map(tuple, repeated_windows.drop_repeated_windows(docs, width, cells=1 << 20).collect())) == want
    assert repeated_windows.drop_repeated_windows(empty, width, cells=1 << 20).count() == 0


def test_windows_are_shuffled_once(docs):
    # Texts, windows, and the windows that each document has first: places of windows stay in their text.
    plan = repeated_windows.drop_repeated_windows(docs.repartition(4), 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("mapInPandas") + plan.count("MapInPandas") == 1 and plan.count("Join") == 1


def test_repeated_bytes(docs, rows, empty):
    length, want = 40, Counter()
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    for i, t in texts:
        cover = np.zeros(len(t) + 1, int)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                cover[k] += 1
                cover[k + length] -= 1
        gone = np.cumsum(cover)[:-1] > 0
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        want[i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    # With small crowds, some or all strings are counted over all tasks instead of being sorted.
    # The last number decides how many fragments are looked up where texts are read: all, some or none.
    for crowd, common in ((50_000, 10_000), (3, 50), (0, 1)):
        found = repeated_bytes.drop_repeated_bytes(docs, length, 10, cells=1 << 20, crowd=crowd, common=common).withColumn("kept", F.sha2("kept", 256))
        assert Counter(map(tuple, found.collect())) == want
    same = repeated_bytes.without_repeated_bytes(docs, length, 10)
    assert same.columns == docs.columns and same.count() == docs.count()
    assert repeated_bytes.drop_repeated_bytes(empty, length, 10, cells=1 << 20).count() == 0


def test_near_duplicates(docs, rows, empty):
    found = simhash.near_duplicate_groups(docs, max_distance=6).collect()
    prints = [(simhash.fingerprint((t or "").encode(), 4) % 2**64, i) for i, t in rows]
    group = list(range(len(prints)))
    for _ in prints:
        near = [[j for j, (b, _) in enumerate(prints) if (a ^ b).bit_count() <= 6] for a, _ in prints]
        group = [min(group[j] for j in some) for some in near]
    smallest = {g: min((i for (_, i), h in zip(prints, group) if h == g and i is not None), default=None) for g in group}
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter((i, smallest[g]) for (_, i), g in zip(prints, group))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 0").count() == 1 and kept.where("doc_id is null").count() == 1
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_packing_and_matrices(docs, rows, empty):
    path, room = bpe.default_path(), 64
    tokenizer = Tokenizer.from_file(path)
    ids = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids]) for i, t in rows]
    placed = packing.pack(packing.token_pieces(docs, path, room), room).toPandas()
    want = Counter()
    for i, some in ids:
        some, start = [*some, 2], 0
        while start < len(some):
            stop = start + ((len(some) - start) % room or room)
            want[i, start, zlib.crc32(np.array(some[start:stop], "<u4").tobytes())] += 1
            start = stop
    got = placed.astype(object).where(placed.notna(), None)
    assert Counter(zip(got["doc_id"], got["start"], got["ids_crc32"])) == want
    for _, inside in placed.sort_values("offset").groupby("sequence_id"):
        assert inside["offset"].tolist() == [0, *inside["length"].cumsum()[:-1]] and inside["length"].sum() <= room
    assert packing.pack(packing.token_pieces(empty, path, room), room).count() == 0

    parts = Counter()
    for r in matrices.packed_matrices(docs, path, room).collect():
        assert len(r.ids) == len(r.position_ids) == room
        for a, b, i, start in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.doc_starts):
            assert r.position_ids[a:b] == list(range(b - a))
            parts[i, start, tuple(r.ids[a:b])] += 1
    assert parts == Counter((i, k, tuple([*some, 50256][k : k + room])) for i, some in ids for k in range(0, len(some) + 1, room))
    assert matrices.packed_matrices(empty, path, room).count() == 0


def test_token_counts(docs, rows, empty):
    from tokenizers import models

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        processor = token_counts.PieceCounter(file.read()).processor
    special = [i for i in range(processor.get_piece_size()) if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)]
    places = {i: place for place, i in enumerate(sorted({*range(processor.get_piece_size())} - {*special}), 1)}
    total = sum(1 / place for place in places.values())
    chance = lambda i: math.log(1 / places[i]) - math.log(total) if processor.get_score(i) > -1e9 and i in places else processor.get_score(i)
    vocabulary = [(processor.id_to_piece(i), chance(i)) for i in range(processor.get_piece_size())]
    unigram = Tokenizer(models.Unigram(vocabulary, 0, True))
    want = Counter((i, len(unigram.encode(processor.normalize(t)).ids) if t else 0) for i, t in rows)
    assert Counter((r.doc_id, r.n_tokens) for r in token_counts.token_counts(docs, path).collect()) == want
    assert token_counts.token_counts(empty, path).count() == 0
    # The merge tokenizer that the file belongs to cuts words a little differently.
    merged = sum(len(processor.encode(t)) for _, t in rows if t)
    assert abs(sum(n * times for (_, n), times in want.items()) - merged) < 0.05 * merged


def test_text_scores(docs, rows, empty):
    words = [(i, [*(t or "").encode().lower().split(), b"end"]) for i, t in rows]
    known = Counter(w for i, some in words if i is not None and i % 3 for w in some)
    total, distinct = sum(known.values()), len(known)
    chance = lambda w: np.log10((known[w] + 0.1) / (total + 0.1 * (distinct + 1)))
    want = sorted((-1 if i is None else i, len(w), round(sum(map(chance, w)), 3)) for i, w in words)
    found = text_scores.score_texts(docs, "doc_id % 3 != 0", frequent=20).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, round(r.base_score, 3)) for r in found)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert np.allclose([g[2] for g in got], [w[2] for w in want], atol=0.01)
    assert all(r.score < 0 and r.train_tokens == total for r in found)
    assert text_scores.score_texts(empty, "true").count() == 0
    # Whether a word is sent to the tasks or joined changes no score.
    scores = lambda rows: sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.score) for r in rows)
    for frequent in (1, 1000):
        assert np.allclose(scores(text_scores.score_texts(docs, "doc_id % 3 != 0", frequent=frequent).collect()), scores(found), atol=1e-4)


def test_text_scores_follow_the_words_before(spark):
    draw = np.random.default_rng(3)
    pairs = [("red", "apple"), ("green", "pear"), ("blue", "plum"), ("black", "cherry")]
    texts = [" ".join(w for k in draw.integers(0, 4, 30) for w in pairs[k]) for _ in range(40)]
    # Two new texts with the same words, none repeated; only one has them in the order of the others.
    texts += ["red apple green pear blue plum", "red pear green plum blue apple"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    same, mixed_up = text_scores.score_texts(docs, "doc_id < 40").where("doc_id >= 40").orderBy("doc_id").collect()
    assert same.score > mixed_up.score + 1


def test_chances_of_all_next_words_add_up_to_one():
    draw = np.random.default_rng(2)
    texts = [draw.integers(1, 9, 200).astype(np.uint64) for _ in range(5)]
    codes = word_mixing.WordCodes.of(np.arange(1, 8, dtype=np.uint64), np.full(7, 125), 125)
    counts = np.zeros((2, 1 << 12, 2), np.float32)
    word_mixing.count_bits(codes, texts, counts)
    model = word_mixing.NextWords(codes, word_mixing.log_odds(counts))
    for t in (0, 1, 31, 32, 100):
        # Every word that could come next, in place of the one that does; 8 stands for all without a code.
        total = sum(10 ** float(model.log10([np.r_[texts[0][:t], np.uint64(word)]])[0][-1]) for word in range(1, 9))
        assert np.isclose(total, 1, atol=1e-3)


def test_chances_from_the_text_so_far():
    draw = np.random.default_rng(1)
    words = draw.integers(1, 6, 300).astype(np.uint64)
    own, left = text_scores.recalled(words, text_scores._grouped(words)[2])
    for t in range(300):
        # Every word that could come next, in place of the one that does.
        total = 0.0
        for word in range(1, 6):
            so_far = np.r_[words[:t], np.uint64(word)]
            total += text_scores.recalled(so_far, text_scores._grouped(so_far)[2])[0][-1]
        assert np.isclose(total + left[t], 1)


def test_benchmark_matches(spark, empty):
    draw = random.Random(5)
    text = lambda n: " ".join("".join(draw.choice("bcdfgaeiou") for _ in range(6)) for _ in range(n))
    items = [(i, text(30) + ". " + text(8) + ".") for i in range(20)]
    reworded = items[4][1].split()
    reworded[::6] = ["other"] * len(reworded[::6])
    texts = [(i, text(200)) for i in range(30)] + [(100, f"{text(77)} {items[3][1]} {text(50)}"), (101, " ".join(reworded)), (102, None), (103, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (None, "x"), (50, None), (51, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {(100, 3), (101, 4)}
    assert decontamination.benchmark_matches(empty, benchmark).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_short_reworded_items_of_a_large_benchmark(spark):
    draw = random.Random(8)
    # Made up for the test: few words, used with very different frequency.
    vocabulary, weights = [f"w{i}" for i in range(600)], [1 / (i + 5) for i in range(600)]
    text = lambda n: draw.choices(vocabulary, weights, k=n)
    items = [text(18) for _ in range(700)]
    docs = []
    for i, item in enumerate(items[::3]):
        reworded = list(item)
        for k in draw.sample(range(18), 6):
            reworded[k] = draw.choice(vocabulary)
        docs.append((3 * i, " ".join([*text(draw.randint(20, 60)), *reworded, *text(40)])))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).where("doc_id = item_id").count()
    assert found == docs.count()
    # Reading the texts again for every group of items changes nothing.
    again = decontamination.benchmark_matches(docs, benchmark, passages_per_read=250).where("doc_id = item_id").count()
    assert again == found


def test_quality_models_on_held_out_rows(spark, empty):
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abcdeimnorst") for _ in range(draw.randint(2, 8)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(80)]
        bad = i % 4 == 0
        rows.append((i, " ".join(w + "##" if bad else w for w in words), int(not bad)))
    table = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality").where("doc_id < 400 or doc_id is null")
    score = additive.scorer(additive.fit_quality(table, labels))
    found = table.select("doc_id", "quality", score("text").alias("score")).where("doc_id >= 400").collect()
    assert all((r.score >= 0.5) == bool(r.quality) for r in found)
    statistics = decision_list.text_statistics(table)
    rules = decision_list.learn(statistics, labels)
    judged = statistics.select("doc_id", decision_list.verdict(rules).isNull().alias("kept")).where("doc_id is not null").collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in judged)
    assert decision_list.learn(decision_list.text_statistics(empty), labels.limit(0)) == []
    assert additive.fit_quality(empty, labels.limit(0)).score(np.zeros((1, len(additive.FEATURES)))) is not None
