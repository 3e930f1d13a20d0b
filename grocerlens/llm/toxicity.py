"""Toxicity scores from class-conditional Kneser-Ney models of words and word pairs.

Two models, of toxic and of ordinary text, say how likely a word is after another.
Counts are labelled documents that use an expression.  Each model takes a discount
off its counts of a word's followers and gives that mass to its counts of single
words, and what it takes off those goes to a distribution that both models share: in
how many different places, after how many different words, a word is found in either
class.  So an expression that one class has by chance is about as likely under either
model, while two ordinary words that are abusive side by side stand out.  Beside
words, their first five letters are counted, which speak for rare forms of a word.

A document's score compares the log-likelihoods under the two models, normalised by
its length.  A few abusive words make a text toxic, however many ordinary ones stand
around them, so only what is clearly likelier in toxic text counts, and the strongest
expressions count once more.  A logistic curve, fitted on labelled documents against
models of the other half of them, turns the comparison into a probability.

All counts are rows of a table, so they grow with the labels.  To find a text's telling
expressions, tasks first look into a bit field of fixed size; only what it lets through
is joined with the table.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.llm.batches import map_batches
from grocerlens.llm.words import mix, word_start_hashes
from grocerlens.workspace import materialize

#: Kinds of expressions: a word after another, a word, and a word's first letters.
PAIR, WORD, STEM = LEVELS = (0, 1, 2)
STEM_LETTERS = 5
#: Taken off each count (at most the count itself), so that one or two chance uses tell nothing.
DISCOUNT = 2.0
#: Log ratio from which an expression is evidence, and how many of the strongest count again.
CLEAR, STRONGEST = 1.0, 3
#: Bits of the field that tasks look into before the join: 8 MB.
FIELD_BITS = 1 << 26
#: Models: of each half of the labelled documents and of all.
MODELS = ("0", "1", "all")
_KEY = ["level", "context", "unit"]


def _expressions(text: str | None) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, the distinct expressions of a text: the word before (0 if none) and the word or stem."""
    words, stems = word_start_hashes(text, None, STEM_LETTERS)
    _, first = np.unique(_mixed(words[:-1], words[1:]), return_index=True)
    found = [(words[:-1][first], words[1:][first])]
    for units in (words, stems):
        units = np.unique(units)
        found.append((np.zeros(len(units), dtype=np.uint64), units))
    return found


def _mixed(context: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """One hash for an expression of two."""
    return mix(context * np.uint64(0xC2B2AE3D27D4EB4F) + unit)


def count_expressions(labelled: DataFrame) -> DataFrame:
    """How many texts use each expression, from ``labelled`` (text, toxic 0 or 1, half 0 or 1).

    Returns level, context, unit and the counts ``ordinary_0``, ``toxic_0``, ``ordinary_1``,
    ``toxic_1`` of either half.
    """

    def count(slices):
        for piece in slices:
            found: dict[tuple[int, int], list] = {}
            for text, kind in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), strict=True):
                for level, own in enumerate(_expressions(text)):
                    found.setdefault((level, kind), []).append(own)
            for (level, kind), all_own in found.items():
                contexts, units = (np.concatenate(column) for column in zip(*all_own, strict=True))
                _, first, counts = np.unique(_mixed(contexts, units), return_index=True, return_counts=True)
                size = len(first)
                if size:
                    yield [[level] * size, contexts[first].view(np.int64), units[first].view(np.int64), [kind] * size, counts]

    kinds = ("ordinary_0", "toxic_0", "ordinary_1", "toxic_1")
    texts = labelled.select("text", (F.col("half") * 2 + F.col("toxic")).cast("int").alias("kind"))
    return (
        map_batches(texts, count, "level int, context bigint, unit bigint, kind int, n bigint")
        .groupBy(*_KEY)
        .agg(*(F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(name) for kind, name in enumerate(kinds)))
    )


def _counts() -> dict[str, Column]:
    """The counts of each class in each model, by column name."""
    found = {}
    for kind in ("ordinary", "toxic"):
        halves = [F.col(f"{kind}_{half}") for half in "01"]
        found |= {f"{kind}_0": halves[0], f"{kind}_1": halves[1], f"{kind}_all": halves[0] + halves[1]}
    return found


def _smoothed(count: Column, total: Column, taken: Column, lower: Column) -> Column:
    """The discounted share of a count, and its part of what was taken off all counts."""
    left = count - F.least(count, F.lit(DISCOUNT))
    return F.when(total > 0, (left + taken * lower) / total).otherwise(lower)


def _totals(counts: DataFrame, *keys: str) -> DataFrame:
    """For each key, its different expressions, the sum of each count and of what is taken off it."""
    sums = [F.count(F.lit(1)).alias("different")]
    for name, count in _counts().items():
        sums += [F.sum(count).alias(f"total_{name}"), F.sum(F.least(count, F.lit(DISCOUNT))).alias(f"taken_{name}")]
    return counts.groupBy(*keys).agg(*sums)


def likelihoods(counts: DataFrame) -> DataFrame:
    """The probability in the models of each expression that can be evidence, from :func:`count_expressions`.

    A word's is that after its context.  Columns are named by class and model, as
    ``toxic_all``.  Expressions in no more toxic texts than the discount takes off are left
    out.  They are nearly all, so only totals are gathered of them.
    """
    names = list(_counts())
    pairs = counts.where(F.col("level") == PAIR)
    telling = materialize(
        counts.where(F.col("toxic_0") + F.col("toxic_1") > DISCOUNT).select(
            *_KEY, *(count.alias(name) for name, count in _counts().items())
        ),
        counts.sparkSession,
        "telling-counts",
    )
    singles, after = telling.where(F.col("level") != PAIR), telling.where(F.col("level") == PAIR)
    sums = {row.level: row for row in _totals(counts, "level").collect()}  # a row for each level

    def whole(name: str) -> Column:
        return F.when(F.col("level") == WORD, _of(sums, WORD, name)).otherwise(_of(sums, STEM, name))

    # Shared by both classes: after how many words a word is found, how many texts use a stem.
    words = singles.where(F.col("level") == WORD).select("unit")
    places = pairs.join(words, "unit", "left_semi").groupBy("unit").agg(F.count(F.lit(1)).alias("places"))
    pooled = F.col("ordinary_all") + F.col("toxic_all")
    uses = F.when(F.col("level") == WORD, F.coalesce("places", F.lit(0))).otherwise(pooled) + F.lit(0.5)
    all_uses = F.when(F.col("level") == WORD, _of(sums, PAIR, "different")).otherwise(
        _of(sums, STEM, "total_ordinary_all") + _of(sums, STEM, "total_toxic_all")
    ) + whole("different") * F.lit(0.5)
    singles = singles.join(places.withColumn("level", F.lit(WORD)), ["level", "unit"], "left").select(
        *_KEY,
        *(_smoothed(F.col(n), whole(f"total_{n}"), whole(f"taken_{n}"), uses / all_uses).alias(n) for n in names),
    )
    by_word = singles.where(F.col("level") == WORD).select("unit", *(F.col(name).alias(f"word_{name}") for name in names))
    contexts = pairs.join(after.select("context").distinct(), "context", "left_semi")
    after = after.join(_totals(contexts, "context"), "context").join(by_word, "unit").select(
        *_KEY,
        *(_smoothed(F.col(n), F.col(f"total_{n}"), F.col(f"taken_{n}"), F.col(f"word_{n}")).alias(n) for n in names),
    )
    return singles.unionByName(after)


def _of(sums: dict, level: int, name: str) -> Column:
    """A total over all expressions of a level."""
    return F.lit(float(sums[level][name]) if level in sums else 0.0)


def _evidence(counts: DataFrame) -> DataFrame:
    """By how much each telling expression's log ratio, ``over_`` each model, is above the clear one."""

    def over(model: str) -> Column:
        # a class without any text has no likelihoods, and nothing to compare
        ratio = F.when((F.col(f"toxic_{model}") > 0) & (F.col(f"ordinary_{model}") > 0), F.log(F.col(f"toxic_{model}") / F.col(f"ordinary_{model}")))
        return F.greatest(F.coalesce(ratio, F.lit(0.0)) - CLEAR, F.lit(0.0)).alias(f"over_{model}")

    found = likelihoods(counts).select(*_KEY, *map(over, MODELS))
    return found.where(F.greatest(*(f"over_{model}" for model in MODELS)) > 0)


def _bit_field(evidence: DataFrame) -> np.ndarray:
    """A field of bits in which the place of every expression in ``evidence`` is set."""

    def mark(slices):
        for piece in slices:
            contexts, units = (piece.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            places = _mixed(contexts, units) % np.uint64(FIELD_BITS)
            yield [(places >> np.uint64(6)).astype(np.int64), (np.uint64(1) << (places & np.uint64(63))).view(np.int64)]

    marks = map_batches(evidence.select("context", "unit"), mark, "place int, bits bigint", rows=1 << 16)
    table = marks.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()  # at most FIELD_BITS / 64 rows
    field = np.zeros(FIELD_BITS // 64, dtype=np.uint64)
    field[table.column("place").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return field


def _features(docs: DataFrame, evidence: DataFrame) -> DataFrame:
    """For each text and model, what its telling expressions add up to.

    Returns own_id, text_hash and an array for each model: per level, the evidence by
    expression and by square root of their number, and the strongest.
    """
    field = docs.sparkSession.sparkContext.broadcast(_bit_field(evidence))

    def look_up(slices):
        row = TaskContext.get().partitionId() << 36
        for piece in slices:
            rows = []
            for text in piece.column(2).to_pylist():
                levels, contexts, units, sizes = [], [], [], []
                for level, (context, unit) in enumerate(_expressions(text)):
                    places = _mixed(context, unit) % np.uint64(FIELD_BITS)
                    is_set = field.value[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)
                    at = np.flatnonzero(is_set)
                    sizes.append(len(unit))
                    levels += [level] * len(at)
                    contexts += context[at].view(np.int64).tolist()
                    units += unit[at].view(np.int64).tolist()
                rows.append((row, sizes, levels, contexts, units))
                row += 1
            yield [piece.column(0), piece.column(1), *zip(*rows, strict=True)]

    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text"), F.col("text").cast("string"))
    found = materialize(
        map_batches(
            texts,
            look_up,
            "own_id bigint, text_hash bigint, row bigint, sizes array<int>, "
            "level array<int>, context array<bigint>, unit array<bigint>",
        ),
        docs.sparkSession,
        "telling-expressions",
    )
    each = found.select("row", F.inline(F.arrays_zip(*_KEY))).join(evidence, _KEY)
    sums = []
    for model in MODELS:
        for level in LEVELS:
            own = F.when(F.col("level") == level, F.col(f"over_{model}"))
            strongest = F.slice(F.sort_array(F.collect_list(own), asc=False), 1, STRONGEST)
            sums.append(
                F.struct(
                    F.coalesce(F.sum(own), F.lit(0.0)).alias("total"),
                    F.aggregate(strongest, F.lit(0.0), lambda total, one: total + one).alias("strongest"),
                ).alias(f"sum_{model}_{level}")
            )
    by_row = each.groupBy("row").agg(*sums)

    def features(model: str) -> Column:
        values = []
        for level in LEVELS:
            own, size = F.col(f"sum_{model}_{level}"), F.greatest(F.get("sizes", F.lit(level)), F.lit(1))
            values += [own["total"] / size, own["total"] / F.sqrt(size), own["strongest"]]
        return F.array(*(F.coalesce(value, F.lit(0.0)) for value in values)).alias(f"features_{model}")

    return found.select("own_id", "text_hash", "row", "sizes").join(by_row, "row", "left").select(
        "own_id", "text_hash", *map(features, MODELS)
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve by Newton's method, the intercept last, lightly regularised.

    A step is halved until it lowers the loss: a whole one can leap away from the optimum
    for good where the classes lie far apart.
    """
    inputs = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(inputs.shape[1])
    if len(labels) == 0:
        return weights
    weights[-1] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    penalty = np.full(len(weights), 0.1)

    def loss(own: np.ndarray) -> float:
        level = inputs @ own
        return np.sum(np.logaddexp(0, level) - labels * level) + penalty @ own**2 / 2

    reached = loss(weights)
    for _ in range(100):
        chance = np.exp(-np.logaddexp(0, -(inputs @ weights)))
        slope = inputs.T @ (chance - labels) + penalty * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        while loss(weights - step) > reached + 1e-9:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
        reached = loss(weights)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 200_000) -> DataFrame:
    """``docs`` (doc_id, text and any others) with a score, 0 to 1, learned from ``labels`` (doc_id, toxic).

    The models count all labelled documents.  The logistic curve is fitted on up to
    ``most_labels`` of them (a hash of the doc_id chooses among more).  Labels other than
    0 and 1 are left out; a document with several counts as toxic if one says so.  A null
    text is empty; an empty text gets the score of a text without evidence.  Without any
    label the score is 0.5.  Repeated rows stay and score alike.  A column ``score`` of
    ``docs`` is replaced.
    """
    docs = docs.drop("score")
    known = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy(F.col("doc_id").cast("bigint").alias("label_id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .withColumn("half", F.pmod(F.xxhash64("label_id", F.lit("half")), F.lit(2)).cast("int"))
    )
    texts = docs.select(F.col("doc_id").cast("bigint").alias("label_id"), F.col("text").cast("string"))
    counts = materialize(count_expressions(texts.join(known, "label_id")), docs.sparkSession, "expression-counts")
    evidence = materialize(_evidence(counts), docs.sparkSession, "toxic-evidence")
    features = materialize(_features(docs, evidence), docs.sparkSession, "toxicity-features")

    sample = (
        features.join(known, F.col("own_id") == F.col("label_id"))
        .select("toxic", F.when(F.col("half") == 0, F.col("features_1")).otherwise(F.col("features_0")).alias("unseen"), "own_id")
        .orderBy(F.xxhash64("own_id"), "own_id")
        .limit(most_labels)
        .toArrow()
    )
    unseen = np.array(sample.column("unseen").to_pylist()).reshape(-1, 3 * len(LEVELS))
    *weights, start = _fit_logistic(unseen, sample.column("toxic").to_numpy().astype(float)).tolist()
    level = sum((F.get("features_all", F.lit(i)) * weight for i, weight in enumerate(weights)), F.lit(start))
    scores = features.dropDuplicates(["own_id", "text_hash"]).select("own_id", "text_hash", (1 / (1 + F.exp(-level))).alias("score"))
    same = docs["doc_id"].cast("bigint").eqNullSafe(scores["own_id"]) & (F.xxhash64(docs["text"]) == scores["text_hash"])
    return docs.join(scores, same).select(*(docs[name] for name in docs.columns), scores["score"])
