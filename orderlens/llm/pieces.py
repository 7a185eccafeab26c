"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the pieces whose log scores add up to the most (Viterbi).
Candidates at each place come from a double-array trie over the pieces' bytes.
A character that no piece covers becomes its UTF-8 bytes, which have pieces of
their own. Blanks are written as the marker U+2581 inside pieces, with one
blank put before the text; decoding turns markers back and drops that blank, so
every text comes back exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.raw import table_path

MARKER = "▁"
MEMO_PARTS = 250_000
CHUNK_CHARS = 500_000  # characters whose new parts are searched together
SHORT_BYTES = 64  # longer parts are searched one by one
SEARCH_WORDS = 8192  # shorter ones are searched so many at a time, which bounds the tables of paths
CODED = "_orderlens_pieces"  # holds the coded text until its fields become columns


def log_scores(scores: list[float]) -> np.ndarray:
    """Log-probabilities of pieces from a model's scores.

    A unigram model stores them as they are. A merge-ranked vocabulary stores
    whole numbers that only order the pieces; Zipf's law then gives the piece of
    rank r a probability in proportion to 1 / r.
    """
    values = np.array(scores, float)
    if not len(values) or (values % 1).any():
        return values
    ranks = np.empty(len(values))
    ranks[np.argsort(-values, kind="stable")] = np.arange(1, len(values) + 1)
    return -np.log(ranks * (1 / np.arange(1, len(values) + 1)).sum())


def build_trie(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A double-array trie: from state s, byte c leads to t = base[s] + c + 1 if
    check[t] == s; value[t] is the key's number there, or -1."""
    tree: dict = {}
    for key, number in keys.items():
        node = tree
        for byte in key:
            node = node.setdefault(byte, {})
        node[-1] = number
    size = 4 * sum(map(len, keys)) + 1024
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken, free, queue = bytearray(size), 257, [(0, tree)]
    taken[0] = 1
    wide = 0  # where the last state with several children went: fuller places before it are not tried again
    for state, node in queue:
        value[state] = node.pop(-1, -1)
        if not node:
            continue
        while taken[free]:
            free += 1
        first, offsets = min(node), [byte + 1 for byte in node]
        place = max(free - first - 1, wide if len(offsets) > 1 else 0)
        while any(taken[place + offset] for offset in offsets):
            place += 1
        if len(offsets) > 1:
            wide = place
        base[state] = place
        for byte, child in node.items():
            taken[place + byte + 1] = 1
            check[place + byte + 1] = state
            queue.append((place + byte + 1, child))
    used = max(i for i in range(size) if taken[i]) + 258  # any byte may be looked up from any state
    return base[:used], check[:used], value[:used]


def vocabulary(pieces: list[str], scores: list[float], byte_ids: dict[int, int]) -> dict:
    """The tables that encoding and decoding need. ``pieces`` lists every id's
    piece (None for control pieces); ``byte_ids`` maps byte values to ids."""
    normal = [i for i, piece in enumerate(pieces) if piece and i not in set(byte_ids.values())]
    logs = np.full(len(pieces), -np.inf)
    logs[normal] = log_scores([scores[i] for i in normal])
    base, check, value = build_trie({pieces[i].encode(): i for i in normal})
    raw = [piece.replace(MARKER, " ").encode() if piece else b"" for piece in pieces]
    for byte, i in byte_ids.items():
        raw[i] = bytes([byte])
    # Where no piece spans the start of a word, or a line feed, a text can be cut there first.
    whole = any(re.search(f"[^{MARKER}]{MARKER}", pieces[i]) for i in normal)
    lines = any("\n" in pieces[i] for i in normal)
    parts = r"(?s:.+)" if whole else r" *[^ ]+| +" if lines else r" *[^ \n]+| +|\n"
    return {"base": base, "check": check, "value": value, "scores": logs, "raw": raw, "parts": parts,
            "bytes": [byte_ids[b] for b in range(256)], "unknown": float(logs[normal].min() - 10 if normal else -10)}


def read_vocabulary(path: str | None = None) -> dict:
    """The vocabulary of a SentencePiece model file with byte pieces; by default
    the one in the folder TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    return vocabulary([None if special[i] else model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                      {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)})


class Encoder:
    """Ids (32-bit, as bytes) of each part of a text, found once and remembered
    for up to ``MEMO_PARTS`` parts. Each part is decoded again when it is found;
    ``changed`` holds those that do not come back as they were."""

    def __init__(self, tables: dict):
        self.tables = tables
        self.memo: dict[str, bytes] = {}
        self.changed: set[str] = set()
        self.base, self.check, self.value, self.scores = (
            memoryview(tables[name]) for name in ("base", "check", "value", "scores"))

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """The ids of each text, and whether they give it back: what a list of ids stands for
        is what its parts stand for, one after the other."""
        split = re.compile(self.tables["parts"]).findall
        parts = [split(" " + text) if text else [] for text in texts]
        new = self.encode_parts(list(set().union(*parts).difference(self.memo)))
        full = len(self.memo) >= MEMO_PARTS
        self.memo.update(new)
        rows = [b"".join(map(self.memo.__getitem__, row)) for row in parts]
        restored = [self.changed.isdisjoint(row) if self.changed else True for row in parts]
        if full:
            for part in new:
                del self.memo[part]
        return rows, restored

    def encode_parts(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of each part. Short ones are searched together."""
        marked = [part.replace(" ", MARKER).encode() for part in parts]
        short = [k for k, (part, data) in enumerate(zip(parts, marked)) if len(data) <= SHORT_BYTES and MARKER not in part]
        found: dict[str, bytes | None] = {}
        for start in range(0, len(short), SEARCH_WORDS):
            some = short[start:start + SEARCH_WORDS]
            found.update(zip([parts[k] for k in some], self.best_paths([marked[k] for k in some])))
        for part in parts:
            if found.get(part) is None:
                found[part] = self.encode_part(part)
        raw = self.tables["raw"]
        for part in parts:
            if b"".join(map(raw.__getitem__, memoryview(found[part]).cast("i"))) != part.encode():
                self.changed.add(part)
        return found

    def encode_part(self, part: str) -> bytes:
        ids: list[int] = []
        for k, plain in enumerate(part.split(MARKER)):
            if k:  # a marker of the text's own is no blank: write its bytes
                ids += [self.tables["bytes"][b] for b in MARKER.encode()]
            ids += self.best_path(plain.replace(" ", MARKER).encode())
        return np.array(ids, np.int32).tobytes()

    def best_paths(self, words: list[bytes]) -> list[bytes | None]:
        """What :meth:`best_path` finds for each word, all words at once: place by place, the
        words that have a path to it follow the trie together. None for words with
        characters that no piece covers."""
        if not words:
            return []
        base, check, value, scores = (self.tables[name] for name in ("base", "check", "value", "scores"))
        lengths = np.array([len(word) for word in words])
        width = lengths.max()
        data = np.zeros((len(words), width), np.uint8)
        data[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(words), np.uint8)
        best = np.full((len(words), width + 1), -np.inf)
        best[:, 0] = 0
        back = np.zeros((len(words), width + 1), np.int16)
        piece_at = np.full((len(words), width + 1), -1, np.int32)
        for start in range(width):
            rows = np.flatnonzero((lengths > start) & (best[:, start] > -np.inf))
            state = np.zeros(len(rows), np.int32)
            for end in range(start + 1, width + 1):
                inside = lengths[rows] >= end
                rows, state = rows[inside], state[inside]
                step = base[state] + data[rows, end - 1] + 1
                known = check[step] == state
                rows, state = rows[known], step[known]
                if not len(rows):
                    break
                piece = value[state]
                score = np.where(piece >= 0, best[rows, start] + scores[piece], -np.inf)
                better = score > best[rows, end]
                at = rows[better]
                best[at, end], back[at, end], piece_at[at, end] = score[better], start, piece[better]
        # A path through unknown characters might be better than one without only where a
        # character has no piece of its own, and such words are left to the plain search.
        covered = np.isfinite(best[np.arange(len(words)), lengths]) & self._all_characters_known(data, lengths)
        steps, rows, place = [], np.flatnonzero(covered), lengths.copy()
        counts = np.zeros(len(words), np.int64)
        while len(rows):
            steps.append((rows, piece_at[rows, place[rows]]))
            counts[rows] += 1
            place[rows] = back[rows, place[rows]]
            rows = rows[place[rows] > 0]
        ends = np.cumsum(counts)
        ids = np.empty(counts.sum(), np.int32)
        for k, (rows, pieces) in enumerate(steps):
            ids[ends[rows] - 1 - k] = pieces
        joined = ids.tobytes()
        return [joined[4 * (end - n):4 * end] if n else None for end, n in zip(ends.tolist(), counts.tolist())]

    def _all_characters_known(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether each word has only characters that are pieces by themselves."""
        base, check, value = (self.tables[name] for name in ("base", "check", "value"))
        inside = np.arange(data.shape[1]) < lengths[:, None]
        tail = inside & (data & 0xC0 == 0x80)
        state, known = np.zeros(data.shape, np.int32), np.ones(data.shape, bool)
        for k in range(data.shape[1]):
            before = np.where(tail[:, k], state[:, k - 1], 0) if k else state[:, 0]
            step = base[before] + data[:, k] + 1
            known[:, k] = check[step] == before
            state[:, k] = np.where(known[:, k], step, 0)
        # a character ends where the next byte starts another one
        last = inside & ~np.pad(tail[:, 1:], ((0, 0), (0, 1)))
        return (~inside | (known & (~last | (value[state] >= 0)))).all(1)

    def best_path(self, data: bytes) -> list[int]:
        base, check, value, scores = self.base, self.check, self.value, self.scores
        n = len(data)
        best, back = [0.0] + [None] * n, [None] * (n + 1)
        for start in range(n):
            so_far = best[start]
            if so_far is None:
                continue
            first = data[start]
            char_end = start + (1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
            state, covered = 0, False
            for end in range(start + 1, n + 1):
                step = base[state] + data[end - 1] + 1
                if check[step] != state:
                    break
                state = step
                piece = value[state]
                if piece >= 0:
                    covered = covered or end == char_end
                    score = so_far + scores[piece]
                    if best[end] is None or score > best[end]:
                        best[end], back[end] = score, (start, piece)
            if not covered:
                score = so_far + self.tables["unknown"]
                if best[char_end] is None or score > best[char_end]:
                    best[char_end], back[char_end] = score, (start, -1)
        ids: list[int] = []
        while n:
            start, piece = back[n]
            # a blank without a piece is written as a blank: the marker's bytes stand for a marker in the text
            ids += [piece] if piece >= 0 else [
                self.tables["bytes"][b] for b in reversed(data[start:n].replace(MARKER.encode(), b" "))]
            n = start
        return ids[::-1]


def encode_texts(texts: pa.Array, encoder: Encoder) -> tuple[list[bytes], list[bool]]:
    """The ids of each text and whether they give it back, some hundred thousand characters at a time."""
    rows, restored, held, size = [], [], [], 0
    for k, text in enumerate(texts, 1):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= CHUNK_CHARS or k == len(texts):
            for done, more in zip((rows, restored), encoder.encode(held)):
                done += more
            held, size = [], 0
    return rows, restored


def decode_ids(ids: np.ndarray, raw: list[bytes]) -> str:
    """The text of one list of ids."""
    return b"".join(map(raw.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def as_lists(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(row) // 4 for row in rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def shared_encoder(shared: Broadcast) -> Encoder:
    """The Python worker's encoder: one memo serves all its tasks."""
    kept = shared.value
    if "encoder" not in kept:
        kept["encoder"] = Encoder(kept["tables"])
    return kept["encoder"]


def encode(text: Column, tables: dict, spark: SparkSession) -> Column:
    """The ids of each whole text (array<int>; null and empty texts have none)."""
    shared = spark.sparkContext.broadcast({"tables": tables})

    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield as_lists(encode_texts(texts, shared_encoder(shared))[0])

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, tables: dict, spark: SparkSession) -> Column:
    """The text of each list of ids (null for null; bytes that are no UTF-8 become U+FFFD)."""
    shared = spark.sparkContext.broadcast(tables["raw"])

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([decode_ids(row.values.to_numpy(), shared.value) if row.is_valid else None for row in lists],
                           pa.string())

    return F.arrow_udf(texts, "string")(ids)


def add_pieces(docs: DataFrame, tables: dict) -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens`` and ``restored``: whether decoding
    the ids gives the text again (a null text counts as empty). Columns of these
    names that ``docs`` already has are replaced.

    Parts of texts are encoded and decoded in one Python worker, so a task needs no second one.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"tables": tables})

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows, restored = encode_texts(texts, shared_encoder(shared))
            yield pa.StructArray.from_arrays([as_lists(rows), pa.array(restored, pa.bool_())], ["token_ids", "restored"])

    coded = F.arrow_udf(code, "token_ids array<int>, restored boolean")(F.col("text"))
    coded = docs.select("*", coded.alias(CODED))
    return coded.withColumns({"token_ids": F.col(CODED).token_ids, "n_tokens": F.size(F.col(CODED).token_ids),
                              "restored": F.col(CODED).restored}).drop(CODED)


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """The piece ids of every document, checked by decoding them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return add_pieces(docs, read_vocabulary(model)).select("doc_id", "n_tokens", "token_ids", "restored")
