"""Quality rules learned as an ordered list of threshold conditions.

Text statistics, learning and scoring all are DataFrame expressions. Learning is
sequential covering: grow a conjunction of thresholds that picks out bad documents,
prune it on rows that it was not grown on, keep it if it is precise enough, take
away the rows that it covers and start again. The result is one conditional
expression that can be read, edited and run anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.snapshots import ensure_checkpoint_dir

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 3


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _repeat_words(words: Column) -> Column:
    """Number of words inside word windows that occur at least twice in ``words``."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeated(ranked: Column) -> Column:
        key = lambda i: F.get(ranked, i)["key"]
        twice = lambda x, i: x["key"].eqNullSafe(key(i - 1)) | x["key"].eqNullSafe(key(i + 1))
        return F.sort_array(F.transform(F.filter(ranked, twice), lambda x: x["start"]))

    def windows(w: Column) -> Column:
        key = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
        keyed = F.transform(w, lambda _, i: F.struct(key(i).alias("key"), i.alias("start")))
        return F.sort_array(F.slice(keyed, F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))))

    # Windows are keyed by the hashes of their words: hashing three numbers is cheaper than three strings.
    return _with(_with(_with(F.transform(words, lambda word: F.xxhash64(word)), windows), repeated), covered)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text; null texts count as empty.

    Words are runs of characters other than the six ASCII white-space signs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    word_counts = _with(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _repeat_words(w).alias("n_repeat_words"),
        ),
    )
    line_counts = _with(lines, lambda x: F.struct(F.size(x).alias("n_lines"), F.size(F.array_distinct(x)).alias("distinct")))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        word_counts.alias("_w"),
        line_counts.alias("_l"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        (F.length(text) - F.length(F.replace(text, F.lit("!")))).cast("long").alias("n_shouts"),
    ).select(
        "doc_id",
        F.col("_w.n_words").cast("long").alias("n_words"),
        F.col("_w.word_chars").cast("long").alias("word_chars"),
        "n_symbols",
        (F.col("_l.n_lines") - F.col("_l.distinct")).cast("long").alias("n_dup_lines"),
        F.col("_w.n_repeat_words").cast("long").alias("n_repeat_words"),
        F.col("_l.n_lines").cast("long").alias("n_lines"),
        "n_capitals",
        "n_shouts",
    )


def _per(count: str, of: str) -> Column:
    return F.coalesce(F.try_divide(F.col(count), F.col(of)), F.lit(0.0))


def measures() -> dict[str, Column]:
    """Named expressions over :func:`text_statistics` that rules may test."""
    return {
        "words": F.col("n_words").cast("double"),
        "word length": _per("word_chars", "n_words"),
        "symbols per word": _per("n_symbols", "n_words"),
        "repeated line share": _per("n_dup_lines", "n_lines"),
        "repeated word share": _per("n_repeat_words", "n_words"),
        "capital share": _per("n_capitals", "word_chars"),
        "shouts per word": _per("n_shouts", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    """``measure > limit`` if ``above``, else ``measure <= limit``."""

    measure: str
    above: bool
    limit: float
    step: int

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:.4g}"

    def column(self) -> Column:
        value = measures()[self.measure]
        return value > self.limit if self.above else value <= self.limit

    def on_steps(self) -> Column:
        """The same test on the step numbers of :func:`_stepped`."""
        value = F.col("steps")[list(measures()).index(self.measure)]
        return value > self.step if self.above else value <= self.step


Rule = tuple[Condition, ...]


def _all(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def _stepped(labelled: DataFrame, limits: list[list[float]]) -> DataFrame:
    """Labelled rows with, per measure, the number of limits that lie below its value."""
    steps = [_below(column, some) for column, some in zip(measures().values(), limits)]
    return labelled.select("bad", "held", F.array(*steps).alias("steps"))


def _below(value: Column, limits: list[float]) -> Column:
    return reduce(lambda a, b: a + b, [(value > x).cast("int") for x in limits], F.lit(0))


def _information(bad: int, good: float) -> float:
    return log2((bad + 1e-9) / (bad + good + 1e-9))


def _grow(rows: DataFrame, limits: list[list[float]], max_conditions: int, loss: float) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions:
        left = rows.where(_all([c.on_steps() for c in rule]))
        cells = left.select("bad", F.posexplode("steps").alias("measure", "step")).groupBy("measure", "step")
        counts: dict[int, dict[int, tuple[int, int]]] = {}
        for r in cells.agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect():
            counts.setdefault(r["measure"], {})[r["step"]] = (r["bad"], r["n"] - r["bad"])
        if not counts:
            return rule
        bad, good = (sum(c[i] for c in next(iter(counts.values())).values()) for i in (0, 1))
        if not bad or not good:
            return rule
        best: tuple[float, Condition | None] = (1e-9, None)
        for number, name in enumerate(measures()):
            low_bad = low_good = 0
            for step, limit in enumerate(limits[number]):
                cell = counts.get(number, {}).get(step, (0, 0))
                low_bad, low_good = low_bad + cell[0], low_good + cell[1]
                for above, p, n in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                    gain = p * (_information(p, loss * n) - _information(bad, loss * good))
                    if gain > best[0]:
                        best = (gain, Condition(name, above, limit, step))
        if best[1] is None:
            return rule
        rule = (*rule, best[1])
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The start of ``rule`` that separates best on ``rows``; the whole rule if none of them is covered."""
    sums = []
    for size in range(1, len(rule) + 1):
        hit = _all([c.on_steps() for c in rule[:size]])
        sums += [F.sum(F.when(hit, F.col("bad"))), F.sum(F.when(hit, 1 - F.col("bad")))]
    found = [x or 0 for x in rows.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()]
    worth = [(p - n) / (p + n) if p + n else -1.0 for p, n in zip(found[::2], found[1::2])]
    return rule[: worth.index(max(worth)) + 1] if any(found) else rule


def _centre(rows: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Move each limit to the middle of the gap that it lies in, so near values fall on the likelier side."""
    conditions = [c for rule in rules for c in rule]
    if not conditions:
        return rules
    ends = []
    for c in conditions:
        value = measures()[c.measure]
        ends += [F.max(F.when(value <= c.limit, value)), F.min(F.when(value > c.limit, value))]
    found = list(rows.agg(*[e.alias(f"e{i}") for i, e in enumerate(ends)]).first())
    middle = {c: replace(c, limit=(low + high) / 2) for c, low, high in zip(conditions, found[::2], found[1::2]) if None not in (low, high)}
    return [tuple(middle.get(c, c) for c in rule) for rule in rules]


def learn(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    loss: float = 20.0,
    min_precision: float = 0.98,
    min_covered: int = 5,
    max_conditions: int = 3,
    steps: int = 32,
) -> list[Rule]:
    """Rules for documents labelled 0, in the order in which they were found.

    Every third labelled document (by a hash of its id) prunes the rules, the others
    grow them. While a rule grows, covering a good document weighs ``loss`` times as
    much as missing a bad one. A rule must cover ``min_covered`` remaining rows of label 0 with
    ``min_precision``. Without usable labels the list is empty.
    """
    ensure_checkpoint_dir(statistics.sparkSession)
    given = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("doc_id"), (1 - F.col(label_col)).cast("long").alias("bad"))
    rows = statistics.join(given, "doc_id").withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0)
    shares = [i / steps for i in range(steps)]
    of_bad = [F.percentile_approx(F.when(F.col("bad") == 1, m), shares, 1000) for m in measures().values()]
    of_good = [F.percentile_approx(F.when(F.col("bad") == 0, m), [*shares, 1.0], 1000) for m in measures().values()]
    found = list(rows.agg(*[c.alias(f"q{i}") for i, c in enumerate(of_bad + of_good)]).first())
    half = len(found) // 2
    limits = [sorted({*(a or []), *(b or [])}) for a, b in zip(found[:half], found[half:])]
    left = _stepped(rows, limits).checkpoint(eager=True)
    rules: list[Rule] = []
    while True:
        rule = _grow(left.where(~F.col("held")), limits, max_conditions, loss)
        if not rule:
            break
        rule = _prune(left.where("held"), rule)
        hit = _all([c.on_steps() for c in rule])
        bad, covered = left.where(hit).agg(F.sum("bad"), F.count("*")).first()
        if (bad or 0) < min_covered or bad < min_precision * covered:
            break
        rules.append(rule)
        left = left.where(~hit)
    return _centre(rows, rules)


def verdict(rules: list[Rule]) -> Column:
    """The first rule that holds, as text; null if the document passes all of them."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(_all([c.column() for c in rule]), F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found
