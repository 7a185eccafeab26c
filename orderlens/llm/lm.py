"""Scoring texts with a log-bilinear language model.

The vocabulary has three parts: the end of a text, the most frequent words, and
classes of all other words by how they end. The model predicts the class of a
token from the one before: a matrix turns the earlier class's vector into the
expected vector of the next, and its product with every class's vector, plus a
bias, is the score. Noise-contrastive estimation fits it without normalising:
it learns to tell true successors from ones drawn by frequency. One matrix
product then gives all normalised probabilities. Within a class, words share
its probability by their counts.

What a word says about its successor is its own, too: every word that occurs
``own_from`` times or more has a vector of its own as context, however many such
words there are. It is fitted, by the same estimation, to what follows the word
in all training texts, starting from the vector of its class.

Word counts and successor counts come from all training texts. Words are
counted where the texts lie and added up in buckets of words. The texts are
dealt into groups once; what a group needs to know of its words comes back
from the buckets that hold the words' successors. The vectors of classes are fitted to the table of
their successor counts, whose size depends on the number of classes alone; those of
single words in the tasks that hold the words' successors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from orderlens.llm.arrays import RollingHash, grouped, slices, text_bytes, word_spans
from orderlens.sources.raw import table_path
from orderlens.sources.store import scratch_table

GROUP_BYTES = 16 << 20
ROWS = 64  # rows of the table of successors that travel together
FIT_WORDS = 1024  # words whose vectors are fitted together
SCORE_TOKENS = 1 << 16  # tokens whose vectors are multiplied together


@dataclass(frozen=True)
class ModelPlan:
    frequent: int = 639  # words that are a class of their own
    endings: int = 384
    dimensions: int = 32
    steps: int = 400
    noise: int = 8  # drawn successors for each true one
    rate: float = 0.02
    seed: int = 7
    own_from: int = 30  # occurrences from which a word has a vector of its own as context
    own_steps: int = 40
    own_rate: float = 0.1
    own_tie: float = 5.0  # occurrences that the vector of its class counts for

    @property
    def classes(self) -> int:
        return 1 + self.frequent + self.endings

    @property
    def context(self) -> np.dtype:
        return np.dtype([("expected", "<f2", (self.dimensions,)), ("normaliser", "<f4")])


def lower_words(data: np.ndarray, offsets: np.ndarray, plan: ModelPlan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every word, A-Z in lower case, and the number of
    words before each text."""
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, before = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), before
    hashes = RollingHash(data).spans(starts, ends)
    last = data[ends - 1].astype(np.int64) * 65536 + data[np.maximum(ends - 2, starts)].astype(np.int64) * 256 + data[
        np.maximum(ends - 3, starts)]
    return hashes, 1 + plan.frequent + last * 40503 % 65521 % plan.endings, before


def classes_of(hashes: np.ndarray, endings: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The class of every word; ``frequent`` holds sorted hashes."""
    if not len(frequent):
        return endings
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, at + 1, endings)


def with_ends(values: np.ndarray, before: np.ndarray, end: float) -> np.ndarray:
    """``values`` of all words with ``end`` after those of each text."""
    return np.insert(values, before[1:], end)


@dataclass(frozen=True)
class Vectors:
    """A fitted model: what each class expects to come next, and the vector, bias and noise share of each class."""

    expected: np.ndarray
    classes: np.ndarray
    bias: np.ndarray
    share: np.ndarray


class Adam:
    """Steps along slopes whose size follows their recent mean and spread."""

    def __init__(self, weights: list[np.ndarray], rate: float, steps: int):
        self.weights, self.rate, self.steps, self.step = weights, rate, steps, 0
        self.mean, self.spread = ([np.zeros_like(w) for w in weights] for _ in range(2))

    def follow(self, slopes: list[np.ndarray]) -> None:
        rate, self.step = self.rate * (1 - self.step / self.steps), self.step + 1
        for weight, mean, spread, slope in zip(self.weights, self.mean, self.spread, slopes):
            mean += 0.1 * (slope - mean)
            spread += 0.001 * (slope * slope - spread)
            weight += rate * (mean / (1 - 0.9**self.step)) / (np.sqrt(spread / (1 - 0.999**self.step)) + 1e-12)


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def fit(successors: np.ndarray, plan: ModelPlan) -> np.ndarray:
    """Normalised log-probabilities [before, after] of a log-bilinear model for a table of counts."""
    model = fit_classes(successors, plan)
    return log_probabilities(model.expected @ model.classes.T + model.bias)


def fit_classes(successors: np.ndarray, plan: ModelPlan) -> Vectors:
    """The vectors of all classes for a table of counts, by noise-contrastive estimation with Adam.

    Every step weighs all counted successors against ``noise`` times as many ones
    drawn by frequency. Both are taken as expectations, so nothing is sampled.
    """
    rng = np.random.default_rng(plan.seed)
    n, d = plan.classes, plan.dimensions
    share = ((successors.sum(0) + 1) / (successors.sum() + n)).astype(np.float32)
    true = (successors / max(successors.sum(), 1)).astype(np.float32)
    drawn = true.sum(1, keepdims=True) * share * plan.noise
    log_noise = np.log(share * plan.noise)
    vectors, turn, bias = weights = [w.astype(np.float32) for w in (
        rng.normal(0, 0.3, (n, d)), np.eye(d) + rng.normal(0, 0.1, (d, d)), np.log(share))]
    adam = Adam(weights, plan.rate, plan.steps)
    for _ in range(plan.steps):
        expected = vectors @ turn
        is_true = 1 / (1 + np.exp(np.clip(log_noise - bias - expected @ vectors.T, -30, 30)))
        pull = true - (true + drawn) * is_true
        back = pull @ vectors
        adam.follow([pull.T @ expected + back @ turn.T, vectors.T @ back, pull.sum(0)])
    return Vectors(vectors @ turn, vectors, bias, share)


def fit_contexts(successors: np.ndarray, classes: np.ndarray, model: Vectors, plan: ModelPlan) -> np.ndarray:
    """Per word the vector it expects to come next, in half precision, and the logarithm of its normaliser.

    ``successors`` counts the classes after each word, ``classes`` has the words' own.
    The model's class vectors stay as they are."""
    total = np.maximum(successors.sum(1, keepdims=True), 1).astype(np.float32)
    true = successors.astype(np.float32) / total
    drawn, log_noise = model.share * plan.noise, np.log(model.share * plan.noise)
    start = model.expected[classes]
    expected = start.copy()
    adam = Adam([expected], plan.own_rate, plan.own_steps)
    for _ in range(plan.own_steps):
        is_true = 1 / (1 + np.exp(np.clip(log_noise - model.bias - expected @ model.classes.T, -30, 30)))
        adam.follow([(true - (true + drawn) * is_true) @ model.classes - plan.own_tie / total * (expected - start)])
    found = np.zeros(len(expected), plan.context)
    found["expected"] = expected
    scores = found["expected"].astype(np.float32) @ model.classes.T + model.bias
    top = scores.max(1)
    found["normaliser"] = top + np.log(np.exp(scores - top[:, None]).sum(1))
    return found


def count_words(texts: DataFrame, plan: ModelPlan, n_buckets: int) -> DataFrame:
    """Word counts of the training ``texts``, stored: rows of ``word``, ``ending``, ``total`` for frequent words, and of
    ``ending``, ``total``, ``words`` for whole classes of endings. Words are counted where the texts lie, and only
    the counts travel."""
    schema = pa.schema([("bucket", pa.int64()), ("hashes", pa.binary()), ("endings", pa.binary()), ("counts", pa.binary())])

    def counted(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, endings = map(np.concatenate, zip(*found))
        hashes, first, n = np.unique(hashes, return_index=True, return_counts=True)
        n, endings, bucket = n.astype(np.uint32), endings[first], (hashes >> np.uint64(20)) % np.uint64(n_buckets)
        by = np.argsort(bucket, kind="stable")
        return pa.RecordBatch.from_pylist([
            {"bucket": int(bucket[k[0]]), "hashes": hashes[k].tobytes(), "endings": endings[k].tobytes(), "counts": n[k].tobytes()}
            for k in np.split(by, np.flatnonzero(np.diff(bucket[by])) + 1) if len(k)], schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for whole in batches:
            for part in slices(whole, "text"):
                data, offsets = text_bytes(part.column(0))
                hashes, endings, _ = lower_words(data, offsets, plan)
                found.append((hashes, endings.astype(np.uint16)))
                size += len(data)
                if size >= GROUP_BYTES:
                    yield counted(found)
                    found, size = [], 0
        if found:
            yield counted(found)

    names = ["word", "ending", "total", "words"]

    def batch(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[name], pa.int64()) if name in columns else pa.nulls(n, pa.int64())
                                           for name in names], names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, "bucket"):
            hashes, endings, counts = (np.frombuffer(b"".join(rows.column(k).to_pylist()), kind)
                                       for k, kind in ((1, np.uint64), (2, np.uint16), (3, np.uint32)))
            words, first, number = np.unique(hashes, return_index=True, return_inverse=True)
            totals = np.bincount(number, counts, len(words)).astype(np.int64)
            ending = endings[first].astype(np.int64)
            top = np.lexsort((words, -totals))[:plan.frequent]
            yield batch(word=words[top].view(np.int64), ending=ending[top], total=totals[top])
            n, v = np.bincount(ending, totals, plan.classes), np.bincount(ending, minlength=plan.classes)
            some = np.flatnonzero(v)
            yield batch(ending=some, total=n[some].astype(np.int64), words=v[some])

    counts = texts.select("text").mapInArrow(count, "bucket long, hashes binary, endings binary, counts binary")
    return scratch_table(counts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        add_up, "word long, ending long, total long, words long"), "word-counts")


def count_successors(docs: DataFrame, frequent: np.ndarray, plan: ModelPlan) -> np.ndarray:
    """How often each class follows each other one in the texts of ``docs``."""
    n = plan.classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(n * n, np.int64)
        for whole in batches:
            for part in slices(whole, "text"):
                hashes, endings, before = lower_words(*text_bytes(part.column(0)), plan)
                after = with_ends(classes_of(hashes, endings, frequent), before, 0)
                table += np.bincount(np.concatenate([[0], after[:-1]]) * n + after, minlength=n * n)
        parts = [(k, table[k * n:(k + ROWS) * n]) for k in range(0, n, ROWS)]
        yield pa.RecordBatch.from_pylist([{"row": k, "counts": part.tobytes()} for k, part in parts if part.any()],
                                         pa.schema([("row", pa.int64()), ("counts", pa.binary())]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(*(column.to_pylist() for column in batch.columns)):
                sums[row] = sums.get(row, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["row", "counts"])

    schema = "row long, counts binary"
    table = np.zeros((n, n), np.int64)
    for row, counts in docs.select("text").mapInArrow(count, schema).repartition("row").mapInArrow(add_up, schema).collect():
        table[row:row + ROWS] = np.frombuffer(counts, np.int64).reshape(-1, n)
    return table


def own_words(common: np.ndarray, frequent: np.ndarray, n_buckets: int) -> np.ndarray:
    """Those of a group's ``common`` words that have a vector of their own as context, by bucket and hash.
    Words that are a class of their own have its vector already."""
    own = np.setdiff1d(common, frequent)
    return own[np.argsort((own >> np.uint64(20)) % np.uint64(n_buckets), kind="stable")]


def pack_contexts(contexts: np.ndarray) -> bytes:
    """``contexts`` compressed, with the bytes that hold signs and exponents side by side."""
    return ZstdCompressor(level=1).compress(contexts.view(np.uint8).reshape(len(contexts), -1, 2).transpose(2, 1, 0).tobytes())


def unpack_contexts(packed: bytes, kind: np.dtype) -> np.ndarray:
    data = np.frombuffer(ZstdDecompressor().decompress(packed), np.uint8).reshape(2, kind.itemsize // 2, -1)
    return np.ascontiguousarray(data.transpose(2, 1, 0)).reshape(-1).view(kind)


def word_totals(rows: pa.Table, frequent: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a group's words and the ``frequent`` ones, in order, and their counts in all training texts;
    ``uses`` has those of the frequent ones."""
    known, totals = (np.concatenate([np.frombuffer(b"".join(rows.column(name).to_pylist()), more.dtype), more])
                     for name, more in (("hashes", frequent), ("totals", uses)))
    by = np.argsort(known)
    return known[by], totals[by]


def find(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of those values that occur in the sorted array ``among``, and where they stand there."""
    if not len(among):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    here = np.flatnonzero(among[at] == values)
    return here, at[here]


def word_contexts(docs: DataFrame, frequent: np.ndarray, model: Vectors, plan: ModelPlan, n_buckets: int) -> DataFrame:
    """Per ``group`` and ``bucket`` the ``hashes`` of all words but the ``frequent`` ones, their ``totals`` in all training
    texts, and the ``contexts`` of its :func:`own_words`, in their order.

    What follows each word is counted per group, and the counts of one word meet in its bucket.
    Their sum is the word's total, which tells whether it has a vector of its own."""
    n = plan.classes
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = {"hashes": np.uint64, "classes": np.uint16, "sizes": np.uint32, "after": np.uint16, "counts": np.uint32}

    def count(table: pa.Table) -> pa.Table:
        found, row, learned = [], 0, ~table.column("held_out").to_numpy()
        for part in slices(table.select(["text"]).combine_chunks().to_batches()[0], "text"):
            hashes, endings, before = lower_words(*text_bytes(part.column(0)), plan)
            classes = classes_of(hashes, endings, frequent)
            after = with_ends(classes, before, 0)
            text = np.repeat(np.arange(len(part)), np.diff(before))
            here = np.flatnonzero(classes > plan.frequent)
            found.append((hashes[here], endings[here].astype(np.uint16), after[here + text[here] + 1].astype(np.uint16),
                          learned[row + text[here]]))
            row += len(part)
        hashes, endings, after, train = map(np.concatenate, zip(*found))
        words, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        bucket = (words >> np.uint64(20)) % np.uint64(n_buckets)
        by = np.argsort(bucket, kind="stable")
        place = np.empty(len(by), np.int64)
        place[by] = np.arange(len(by))
        pairs, counts = np.unique(place[number[train]] * n + after[train], return_counts=True)
        words, classes, bucket, word_of = words[by], endings[first[by]], bucket[by], pairs // n
        sizes, after = np.bincount(word_of, minlength=len(words)), pairs % n
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(words) else []
        rows = []
        for a, b in zip(starts, [*starts[1:], len(words)]):
            mine = slice(*np.searchsorted(word_of, [a, b]))
            values = {"hashes": words[a:b], "classes": classes[a:b], "sizes": sizes[a:b], "after": after[mine], "counts": counts[mine]}
            rows.append({"bucket": int(bucket[a]), "group": table.column("group")[0].as_py()} | {
                name: values[name].astype(kind).tobytes() for name, kind in kinds.items()})
        return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int64()), ("group", pa.int64()), *[(name, pa.binary()) for name in kinds]]))

    facts = pa.schema([("group", pa.int64()), ("bucket", pa.int64()), ("hashes", pa.binary()), ("totals", pa.binary()), ("contexts", pa.binary())])

    def fit_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, "bucket"):
            columns = {name: rows.column(2 + k).to_pylist() for k, name in enumerate(kinds)}
            hashes, classes, sizes, after, counts = (np.frombuffer(b"".join(columns[name]), kind) for name, kind in kinds.items())
            found, first, number = np.unique(hashes, return_index=True, return_inverse=True)
            word_of = np.repeat(number, sizes)
            totals = np.bincount(word_of, counts, len(found)).astype(np.int64)
            own = totals >= plan.own_from
            fitted, place = np.flatnonzero(own), np.cumsum(own) - 1
            some = np.flatnonzero(own[word_of])
            some = some[np.argsort(word_of[some], kind="stable")]
            word_of, after, counts = place[word_of[some]], after[some].astype(np.int64), counts[some]
            contexts = np.zeros(len(fitted), plan.context)
            for k in range(0, len(fitted), FIT_WORDS):
                size = min(FIT_WORDS, len(fitted) - k)
                a, b = np.searchsorted(word_of, [k, k + size])
                table = np.bincount((word_of[a:b] - k) * n + after[a:b], counts[a:b], size * n).reshape(size, n)
                contexts[k:k + size] = fit_contexts(table, classes[first[fitted[k:k + size]]], shared.value, plan)
            ends = np.cumsum([len(x) // 8 for x in columns["hashes"]])
            for bucket, group, known, a, b in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), columns["hashes"], [0, *ends], ends):
                words = number[a:b]
                mine = place[words[own[words]]]
                yield pa.RecordBatch.from_pylist([{"group": group, "bucket": bucket, "hashes": known, "totals": totals[words].tobytes(),
                                                   "contexts": pack_contexts(contexts[mine]) if len(mine) else None}], facts)

    counted = docs.groupBy("group").applyInArrow(count, "bucket long, group long, " + ", ".join(f"{name} binary" for name in kinds))
    return counted.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        fit_words, "group long, bucket long, hashes binary, totals binary, contexts binary")


def score_texts(docs: DataFrame, plan: ModelPlan = ModelPlan()) -> DataFrame:
    """Scores of all ``docs`` (``doc_id``, ``text``, ``held_out``), learned from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by word counts
    with one added) and ``score`` (by the model). A null text counts as empty: it is the
    end alone. Repeated rows are learned from and scored one by one.
    """
    n_groups = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    docs = docs.select("doc_id", "text", "held_out", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_groups)).alias("group"))
    n_ends = docs.where("not held_out").count()
    words = count_words(docs.where("not held_out"), plan, n_groups)
    top = words.where("word is not null").orderBy(F.desc("total"), "word").limit(plan.frequent).select("word", "ending", "total").collect()
    members = np.zeros((2, plan.classes), np.int64)  # tokens and different words of each class of endings
    for ending, total, different in words.where("words is not null").groupBy("ending").agg(F.sum("total"), F.sum("words")).collect():
        members[:, ending] = total, different
    n_tokens, n_words = int(members[0].sum()) + n_ends, int(members[1].sum()) + (n_ends > 0)
    for _, ending, total in top:
        members[:, ending] -= total, 1
    frequent, uses = np.array([row.word for row in top], np.int64).view(np.uint64), np.array([row.total for row in top], np.int64)
    frequent, uses = frequent[np.argsort(frequent)], uses[np.argsort(frequent)]
    model = fit_classes(count_successors(docs.where("not held_out"), frequent, plan), plan)
    shared = docs.sparkSession.sparkContext.broadcast((model, log_probabilities(model.expected @ model.classes.T + model.bias)))
    facts = word_contexts(docs, frequent, model, plan, n_groups)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        known, totals = word_totals(right, frequent, uses)
        own = own_words(known[totals >= plan.own_from], frequent, n_groups)
        packed = sorted((k, x) for k, x in zip(right.column("bucket").to_pylist(), right.column("contexts").to_pylist()) if x)
        contexts = np.concatenate([np.zeros(0, plan.context), *[unpack_contexts(x, plan.context) for _, x in packed]])
        by = np.argsort(own)
        own, (model, log_next) = own[by], shared.value
        sums = []
        for part in slices(left.select(["text"]).combine_chunks().to_batches()[0], "text") if len(left) else ():
            hashes, endings, before = lower_words(*text_bytes(part.column(0)), plan)
            counts = totals[np.searchsorted(known, hashes)] if len(hashes) else np.zeros(0, np.int64)
            after = classes_of(hashes, endings, frequent)
            within = np.where(after > plan.frequent, np.log10((counts + 1) / (members[0] + members[1] + 1)[after]), 0.0)
            after, counts = with_ends(after, before, 0), with_ends(counts, before, n_ends)
            score = log_next[np.concatenate([[0], after[:-1]]), after]
            here, at = find(hashes, own)
            following = here + np.repeat(np.arange(len(part)), np.diff(before))[here] + 1
            for k in range(0, len(here), SCORE_TOKENS):
                context, token = contexts[by[at[k:k + SCORE_TOKENS]]], following[k:k + SCORE_TOKENS]
                score[token] = (np.einsum("ij,ij->i", context["expected"].astype(np.float32), model.classes[after[token]])
                                + model.bias[after[token]] - context["normaliser"])
            score = score / np.log(10) + with_ends(within, before, 0.0)
            starts = before[:-1] + np.arange(len(part))
            sums.append([np.diff(before) + 1, np.add.reduceat((counts > 0).astype(np.int64), starts),
                         np.add.reduceat(np.log10((counts + 1) / (n_tokens + n_words + 1)), starts), np.add.reduceat(score, starts)])
        columns = [np.concatenate(x) for x in zip(*sums)] if sums else [[]] * 4
        return pa.Table.from_arrays([left.column("doc_id"), left.column("held_out"), *map(pa.array, columns)],
                                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = docs.groupBy("group").cogroup(facts.groupBy("group")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a checksum of the id, is held out from training."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return score_texts(docs.select("doc_id", "text", (part == 2).alias("held_out")))
