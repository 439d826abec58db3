"""A hashed maximum-entropy language model and the scores it gives to documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.hashing import find_words, hash_words, mix, slices
from emporium.llm.native import save

CLASS_LEVELS = 9
CLASSES = 2**CLASS_LEVELS - 1  # of words, by their last letters; number CLASSES is the end of a text
PART_LEVELS = 3  # each class has 2**PART_LEVELS parts, by the words' hashes
LEVELS = CLASS_LEVELS + PART_LEVELS
GROUPS = 8  # of classes that stand in similar company; number GROUPS is the start of a text
HISTORY = 3
CONTEXTS = (GROUPS + 1) ** HISTORY
#: Which of the last three words a feature looks at: n-grams, and skips that leave words out.
TEMPLATES = ((), (0,), (1,), (2,), (0, 1), (0, 2), (0, 1, 2))
FEATURES = 1024
END = np.uint64(0)
SMOOTHING = 0.1
MOST_WEIGHTS = 2**21  # of word histories; they share weights by hash
CAUTION = 100  # variance added to that of a weight, so that rare histories say little
BLOCK = 2**16  # weights in one row of a shuffle
RUN = 2**12  # tokens handled at once, for the processor's cache
KEPT_ENTRIES = 2_000_000
COMMON_WORDS = 250_000


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, classes, first token number of each text); every text ends with END."""
    data, start, end, first = find_words(texts)
    tail = np.zeros(len(start), np.uint64)
    for back in (1, 2, 3):
        letter = data[np.maximum(end - back, 0)].astype(np.uint64)
        tail = tail * np.uint64(256) + np.where(end - back >= start, letter, np.uint64(0))
    classes = (mix(tail) % np.uint64(CLASSES)).astype(np.int64)
    stops = first[1:]
    return (
        np.insert(hash_words(data, start, end), stops, END),
        np.insert(classes, stops, CLASSES),
        first + np.arange(len(first)),
    )


def contexts(groups: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for the groups of the three tokens before each token."""
    place = np.arange(len(groups)) - np.repeat(first[:-1], np.diff(first))
    code = np.zeros(len(groups), np.int64)
    for back in range(1, HISTORY + 1):
        before = np.concatenate([np.full(min(back, len(groups)), GROUPS), groups[:-back]])
        code = code * (GROUPS + 1) + np.where(place >= back, before, GROUPS)
    return code


def word_histories(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of the words before each token, one row per template but the empty one."""
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    before = []
    for back in range(1, HISTORY + 1):
        shifted = np.concatenate([np.zeros(min(back, len(hashes)), np.uint64), hashes[:-back]])
        before.append(np.where(place >= back, shifted, END))
    rows = []
    for number, template in enumerate(TEMPLATES[1:]):
        key = np.full(len(hashes), number + 1, np.uint64)
        for back in template:
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + before[back])
        rows.append(key.view(np.int64))
    return np.stack(rows)


def parts(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Number of each token's part of its class, among those of all classes."""
    return classes << PART_LEVELS | (hashes >> np.uint64(64 - PART_LEVELS)).astype(np.int64)


def branch_odds(shares: np.ndarray) -> np.ndarray:
    """Log odds of the upper half at every node of a binary tree over the last axis.

    The root is node 1, and the halves of node i are nodes 2 * i and 2 * i + 1.
    """
    odds, nodes = np.zeros(shares.shape, np.float32), 1
    while nodes < shares.shape[-1]:
        halves = shares.reshape(*shares.shape[:-1], nodes, 2, -1).sum(axis=-1)
        odds[..., nodes : 2 * nodes] = np.log(halves[..., 1] / halves[..., 0])
        nodes *= 2
    return odds


def node_keys() -> np.ndarray:
    """What a tree node adds to a feature's hash; four levels share a line of 16 weights."""
    node = np.arange(2**LEVELS)
    level = np.frexp(np.maximum(node, 1))[1] - 1
    top = node >> level % 4
    return (mix(top.astype(np.uint64)).view(np.int64) & ~15) | (node - (top << level % 4) + (1 << level % 4))


def branches(
    found: tuple[np.ndarray, np.ndarray, np.ndarray], context: np.ndarray, odds: tuple[np.ndarray, np.ndarray], weights: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Every branch on the way to the parts of the ``tokens`` found.

    Yields (which tokens, numbers of their weights, 1 for the upper half, its log odds).
    """
    hashes, classes, first = found
    by_context, by_part = odds
    features = word_histories(hashes, first) & len(weights) - 1
    part, keys, fitted = parts(hashes, classes), node_keys() & len(weights) - 1, weights.any()
    for start in range(0, len(part), RUN):
        here = slice(start, start + RUN)
        for level in range(LEVELS):
            node = 1 << level | part[here] >> LEVELS - level
            upper = (part[here] >> LEVELS - level - 1 & 1).astype(np.float32)
            places = features[:, here] ^ keys[node]
            known = by_context[context[here], node] if level < CLASS_LEVELS else by_part[node]
            yield here, places, upper, known + weights[places].sum(axis=0) if fitted else known


def _count(documents: DataFrame) -> DataFrame:
    """(word, class, n) over all texts; with class -1, ``word`` stands for two classes in a row."""

    def rows(words: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(words.view(np.int64)), pa.array(classes, pa.int32()), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "class", "n"])

    def add_up(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        words, classes, counts = map(np.concatenate, zip(*parts, strict=True))
        words, first, place = np.unique(words, return_index=True, return_inverse=True)
        return rows(words, classes[first], np.bincount(place, counts).astype(np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((CLASSES + 1) ** 2, np.int64)
        parts: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for _, run in slices(batch.column(0).to_pylist()):
                hashes, classes, first = tokens(run)
                after = np.ones(len(classes), bool)
                after[first[:-1]] = False
                after = np.flatnonzero(after)
                pairs += np.bincount(classes[after - 1] * (CLASSES + 1) + classes[after], minlength=len(pairs))
                words, at, n = np.unique(hashes, return_index=True, return_counts=True)
                parts.append((words, classes[at], n))
                if sum(len(part[0]) for part in parts) > KEPT_ENTRIES:
                    yield add_up(parts)
                    parts = []
        if parts:
            yield add_up(parts)
        seen = np.flatnonzero(pairs)
        yield rows(seen.astype(np.uint64), np.full(len(seen), -1), pairs[seen])

    counted = documents.select("text").mapInArrow(count, "word bigint, class int, n bigint")
    return counted.groupBy("word", "class").agg(F.sum("n").alias("n"))


def group_classes(pairs: np.ndarray) -> np.ndarray:
    """Put word classes with similar neighbours into GROUPS groups.

    ``pairs[a, b]`` counts class b after class a.  The leading singular vectors
    of the scaled matrix are clustered by k-means from spread-out first centres.
    """
    both = pairs + pairs.T + 1e-3
    weight = both.sum(axis=1)
    vectors, values, _ = np.linalg.svd(both / np.sqrt(np.outer(weight, weight)))
    points = vectors[:, 1:GROUPS] * values[1:GROUPS] / np.sqrt(weight / weight.sum())[:, None]
    points /= np.linalg.norm(points, axis=1, keepdims=True) + 1e-12
    centres = points[[int(weight.argmax())]]
    while len(centres) < GROUPS:
        gap = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, points[int((gap * np.sqrt(weight)).argmax())]])
    for _ in range(30):
        group = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for g in range(GROUPS):
            if (group == g).any():
                centres[g] = np.average(points[group == g], axis=0, weights=weight[group == g])
    return group


def context_features() -> np.ndarray:
    """Hashed feature numbers of every context, one column per template."""
    code = np.arange(CONTEXTS)
    history = [code // (GROUPS + 1) ** (HISTORY - 1 - back) % (GROUPS + 1) for back in range(HISTORY)]
    columns = []
    for number, template in enumerate(TEMPLATES):
        key = np.full(CONTEXTS, number + 1, np.uint64)
        for back in template:
            key = mix(key * np.uint64(31) + history[back].astype(np.uint64))
        columns.append((mix(key) % np.uint64(FEATURES)).astype(np.int64))
    return np.stack(columns, axis=1)


def class_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Softmax over word classes for each row of active features."""
    scores = weights[features].sum(axis=1, dtype=np.float64)
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _context_counts(documents: DataFrame, groups: np.ndarray) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CONTEXTS * (CLASSES + 1), np.int64)
        for batch in batches:
            for _, run in slices(batch.column(0).to_pylist()):
                _, classes, first = tokens(run)
                cells += np.bincount(contexts(groups[classes], first) * (CLASSES + 1) + classes, minlength=len(cells))
        seen = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen // (CLASSES + 1)), pa.array(seen % (CLASSES + 1)), pa.array(cells[seen])], names=["context", "class", "n"]
        )

    counted = documents.select("text").mapInArrow(count, "context bigint, class bigint, n bigint")
    return counted.groupBy("context", "class").agg(F.sum("n").alias("n"))


def _train(cells: DataFrame, class_share: np.ndarray, rounds: int) -> np.ndarray:
    """Fit the class softmax by gradient updates over the distributed context counts.

    Starts from the classes' overall shares.  In each round every task works out
    observed minus expected counts per feature and class on its contexts.  The
    driver adds these up, one table of fixed size per task, and takes a step
    scaled by the expected counts and the number of features of a context, which
    keeps the steps from overshooting.
    """
    features = context_features()
    active = np.zeros((CONTEXTS, FEATURES), np.float32)
    np.add.at(active, (np.arange(CONTEXTS)[:, None], features), 1)
    weights = np.zeros((FEATURES, CLASSES + 1), np.float32)
    weights[features[0, 0]] = np.log(class_share)
    cells = save(cells.repartition(4, "context"), "context-counts")

    def gradient_of(weights: np.ndarray) -> np.ndarray:
        def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros((CONTEXTS, CLASSES + 1))
            for batch in batches:
                context, kind, n = (column.to_numpy() for column in batch.columns)
                np.add.at(seen, (context, kind), n)
            expected = class_probabilities(weights, features) * seen.sum(axis=1, keepdims=True)
            sums = np.stack([active.T @ seen, active.T @ expected]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], names=["sums"])

        parts = cells.mapInArrow(gradient, "sums binary").toArrow().column(0)
        return sum((np.frombuffer(part.as_py(), np.float32) for part in parts), np.zeros(2 * weights.size))

    for _ in range(rounds):
        observed, expected = gradient_of(weights).reshape(2, *weights.shape)
        step = np.clip((observed - expected) / (expected + 1), -1, 2) / len(TEMPLATES)
        weights = (weights + step).astype(np.float32)
    return class_probabilities(weights, features)


def _learn_words(
    documents: DataFrame, groups: np.ndarray, odds: tuple[np.ndarray, np.ndarray], train_tokens: int, rounds: int
) -> np.ndarray:
    """Weights of the hashed word histories at the branches of the word tree.

    In each round every task adds up, per weight, how far the turns taken are
    from those expected, and the variance of the latter.  Blocks of these sums
    are shuffled and added, and each weight takes a damped Newton step.  The
    number of weights grows with the training tokens up to MOST_WEIGHTS.
    """
    size = min(max(1 << (train_tokens // 32).bit_length(), BLOCK), MOST_WEIGHTS)

    def change_of(weights: np.ndarray) -> pa.Table:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size, np.complex64)  # gaps and variances, so that both are added at once
            for batch in batches:
                for _, run in slices(batch.column(0).to_pylist()):
                    found = tokens(run)
                    context = contexts(groups[found[1]], found[2])
                    for _, places, upper, score in branches(found, context, odds, weights):
                        chance = 1 / (1 + np.exp(-score))
                        turn = np.empty(len(chance), np.complex64)
                        turn.real, turn.imag = upper - chance, chance * (1 - chance)
                        for place in places:
                            np.add.at(sums, place, turn)
            for block in range(size // BLOCK):
                part = sums[block * BLOCK : (block + 1) * BLOCK].tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part])], names=["block", "sums"])

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, part in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    total.setdefault(block, np.zeros(BLOCK, np.complex128))
                    total[block] += np.frombuffer(part, np.complex64)
            for block, sums in total.items():
                change = np.clip(sums.real / (sums.imag + CAUTION) / 2, -1, 1).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([change.tobytes()])], names=["block", "change"])

        added = documents.select("text").mapInArrow(add_up, "block bigint, sums binary").repartition("block")
        return added.mapInArrow(step, "block bigint, change binary").toArrow()

    weights = np.zeros(size, np.float32)
    for _ in range(rounds):
        changed = weights.copy()
        for block, change in zip(*(column.to_pylist() for column in change_of(weights).columns), strict=True):
            changed[block * BLOCK : (block + 1) * BLOCK] += np.frombuffer(change, np.float32)
        weights = changed
    return weights


def _common_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and counts of the commonest words, COMMON_WORDS at most."""
    step = F.floor(8 * F.log2("n")).alias("step")
    least, room = None, COMMON_WORDS
    for row in counts.groupBy(step).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect():
        room -= row["words"]
        if room < 0:
            break
        least = row["step"]
    if least is None:
        return np.array([END]), np.array([0])
    found = counts.where(F.floor(8 * F.log2("n")) >= least).select("word", "n").toArrow()
    words, n = found.column(0).to_numpy().view(np.uint64), found.column(1).to_numpy()
    order = np.argsort(words)
    return words[order], n[order]


def _partial_scores(
    documents: DataFrame, common: tuple[np.ndarray, np.ndarray], groups: np.ndarray,
    odds: tuple[np.ndarray, np.ndarray], weights: np.ndarray, in_part: np.ndarray,
) -> DataFrame:
    """One row per document, ``word`` NULL, and one per rare word in it for the lookup that follows."""
    words, counts = common
    logs = np.log10(counts + SMOOTHING)
    schema = pa.schema([
        ("row", pa.int64()), ("doc_id", pa.int64()), ("learned", pa.bool_()), ("word", pa.int64()),
        ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("by_word", pa.float64()), ("by_part", pa.float64()),
    ])

    def batch_of(size: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [columns[f.name] if isinstance(columns.get(f.name), pa.Array) else
             pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema],
            schema=schema,
        )

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, run in slices(batch.column(3).to_pylist()):
                hashes, classes, first = found = tokens(run)
                row, doc_id, learned = (batch.column(i).slice(start, len(run)) for i in range(3))
                place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                known = (words[place] == hashes) & (counts[place] > 0)
                unlikely = np.ones(len(hashes))
                for here, _, upper, score in branches(found, contexts(groups[classes], first), odds, weights):
                    unlikely[here] *= 1 + np.exp(score * (1 - 2 * upper))
                by_part = -np.log10(unlikely) - in_part[parts(hashes, classes)]
                yield batch_of(
                    len(run), row=row, doc_id=doc_id, learned=learned, n_tokens=np.diff(first),
                    n_known=np.add.reduceat(known.astype(np.int64), first[:-1]),
                    by_word=np.add.reduceat(np.where(known, logs[place], 0.0), first[:-1]),
                    by_part=np.add.reduceat(by_part, first[:-1]),
                )
                rare = np.flatnonzero(~known)
                rows = np.repeat(row.to_numpy(), np.diff(first))[rare]
                yield batch_of(len(rare), row=rows, word=hashes[rare].view(np.int64))

    kind = (
        "row bigint, doc_id bigint, learned boolean, word bigint, n_tokens bigint, n_known bigint, "
        "by_word double, by_part double"
    )
    return documents.select("row", "doc_id", "learned", "text").mapInArrow(score_texts, kind)


def score_documents(documents: DataFrame, learn: Column, rounds: int = 10, word_rounds: int = 1) -> DataFrame:
    """Log10 probability of every text, from a model of the rows where ``learn`` is true.

    P(word | before) = P(part | before) * P(word | part).  Words belong to classes
    by their last letters, and each class has parts.  The first factor is a
    maximum-entropy model with hashed n-gram and skip features of the last three
    words and of their groups: the groups' features are fitted first, then those
    of the words themselves, at every branch of a binary tree over the parts.
    The second is the word's smoothed share of its part; each part keeps a share
    for unseen words.

    Word counts stay distributed.  The commonest words, at most COMMON_WORDS,
    travel to the tasks; rarer ones are looked up by a join.

    Returns one row per row of ``documents``: doc_id, learned, n_tokens, n_known,
    train_tokens, base_score (from smoothed word counts alone) and score.  NULL
    texts are empty: just an end.  Without a row to learn from, all is unseen.
    """
    documents = documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learned"))
    counted = save(_count(documents.where("learned")), "word-counts")
    counts = counted.where("class >= 0")
    pairs = np.zeros((CLASSES + 1) ** 2)
    found = counted.where("class < 0").select("word", "n").toArrow()
    pairs[found.column(0).to_numpy()] = found.column(1).to_numpy()
    groups = np.append(group_classes(pairs.reshape(CLASSES + 1, -1)[:CLASSES, :CLASSES]), GROUPS)

    sizes = np.zeros((2, 2**LEVELS))
    part = F.col("class") * 2**PART_LEVELS + F.shiftrightunsigned("word", 64 - PART_LEVELS)
    for number, tokens_in, words_in in counts.groupBy(part).agg(F.sum("n"), F.count(F.lit(1))).collect():
        sizes[:, number] = tokens_in, words_in
    train_tokens, train_words = (int(x) for x in sizes.sum(axis=1))
    in_part = sizes[0] + SMOOTHING * (sizes[1] + 1)
    share = sizes[0].reshape(CLASSES + 1, -1).sum(axis=1) + SMOOTHING
    learned = documents.where("learned")
    likely = _train(_context_counts(learned, groups), share / share.sum(), rounds)
    odds = branch_odds(likely), branch_odds(in_part)
    weights = _learn_words(learned, groups, odds, train_tokens, word_rounds)

    rows = documents.withColumn("row", F.monotonically_increasing_id())
    partial = save(_partial_scores(rows, _common_words(counts), groups, odds, weights, np.log10(in_part)), "partial-scores")
    rare = (
        partial.where("word IS NOT NULL").select("row", "word").join(counts.select("word", "n"), "word", "left")
        .groupBy("row").agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"), F.count("n").alias("rare_known")
        )
    )
    by_word = F.col("by_word") + F.coalesce("rare_logs", F.lit(0.0))
    return partial.where("word IS NULL").join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (by_word - F.col("n_tokens") * float(np.log10(train_tokens + SMOOTHING * (train_words + 1)))).alias("base_score"),
        (by_word + F.col("by_part")).alias("score"),
    )
