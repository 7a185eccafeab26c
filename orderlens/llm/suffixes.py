"""Removing text that repeats across documents, with suffix arrays.

Every string of 50 bytes belongs to the document with the smallest ``doc_id``
that holds it; elsewhere the bytes that it covers are removed.

Strings are dealt to tasks by an *anchor*: the 20 bytes with the least hash
inside them. Equal strings have equal anchors, so all copies meet in one bucket.
First only the hashes of anchors travel, which tells what can repeat at all.
Then the stretches of text around repeated anchors are sent, each different one
once per group of documents, with its first document. Within a bucket they form
one text with a suffix array. Extending all intervals of its Burrows-Wheeler
transform backward, breadth first, finds common prefixes in increasing length;
it stops at 50 bytes, and what is not separated by then are the repeats.

A phrase that stands in very many different surroundings would bring all of them to
one task. Strings with such an anchor are dealt by the hash of all their bytes.

Documents are worked on in groups of about ``GROUP_BYTES``. What returns to a
group are the strings that its documents own, at most one place for each
different string, however often a passage repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from zstandard import ZstdCompressor, ZstdDecompressor

from orderlens.llm.arrays import RollingHash, grouped, segment_ids, slices, text_bytes
from orderlens.sources.raw import table_path

ANCHOR_BYTES = 20
GROUP_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20  # of all text, for each bucket of anchors
SORTED_BYTES = 1 << 20  # text that gets one suffix array, as a rule
HOT_STRETCHES = 4096  # different stretches around one anchor that still go to one task


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, by their start."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def stretches(rolling: RollingHash, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``length`` bytes with a common anchor: the anchor's hash,
    the start of the first string and that of the last."""
    if offsets[-1] < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = sliding_least(rolling.windows(ANCHOR_BYTES), length - ANCHOR_BYTES + 1)
    whole = np.ones(len(least), bool)  # strings within one text
    edge = (offsets[1:-1, None] - np.arange(1, length)).ravel()
    whole[edge[(edge >= 0) & (edge < len(whole))]] = False
    change = np.flatnonzero((least[1:] != least[:-1]) | (whole[1:] != whole[:-1])) + 1
    first, last = np.concatenate([[0], change]), np.concatenate([change, [len(least)]]) - 1
    keep = whole[first]
    return least[first[keep]], first[keep], last[keep]


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes of ``text`` and each suffix's place among them."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:n + k]
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    places = np.arange(n)
    group = np.maximum.accumulate(np.where(new, places, 0))
    rank = np.zeros(n + 1, np.int64)
    rank[order] = group + 1
    step = 8
    while True:
        tied = np.flatnonzero(~(new & np.concatenate([new[1:], [True]])))
        if not len(tied):
            return order, rank[:n] - 1
        some = order[tied]
        key = (group[tied] << 32) | rank[np.minimum(some + step, n)]
        by = np.argsort(key)
        order[tied], key = some[by], key[by]
        new[tied[1:]] |= key[1:] != key[:-1]
        group[tied] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        rank[order[tied]] = group[tied] + 1
        step *= 2


def equal_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` in order, and a number for each that is equal for those
    with ``length`` bytes in common. A zero byte ends a string and equals nothing."""
    order, place = suffix_array(text)
    head = text[order]
    apart = np.concatenate([[True], head[1:] != head[:-1]]) | (head == 0)
    # Each suffix is the next one extended backward by a byte. Two neighbours that
    # begin alike share one byte more than what separates the two extended ones.
    came_from = place[np.minimum(order + 1, len(text) - 1)]
    inside = np.flatnonzero(~apart)
    upper, lower = came_from[inside], came_from[inside - 1]
    for _ in range(1, length):
        if not len(inside):
            break
        intervals = np.cumsum(apart, dtype=np.int32)
        ends = intervals[upper] != intervals[lower]
        apart[inside[ends]] = True
        inside, upper, lower = inside[~ends], upper[~ends], lower[~ends]
    return order, np.cumsum(apart) - 1


PIECES = [("part", np.uint16), ("sizes", np.uint32), ("owner", np.int64), ("group", np.int64), ("start", np.int64)]


def _pack(**columns: np.ndarray) -> dict[str, bytes]:
    return {name: np.ascontiguousarray(values).tobytes() for name, values in columns.items()}


def take_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all spans, end to end."""
    before = np.cumsum(sizes) - sizes
    return data[np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)]


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def owned_rows(group: np.ndarray, start: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of strings that their documents own, a row for each group."""
    by = np.argsort(group, kind="stable")
    for part in np.split(by, np.flatnonzero(np.diff(group[by])) + 1) if len(by) else []:
        yield pa.RecordBatch.from_pylist(
            [{"group": int(group[part[0]])} | _pack(start=start[part], count=count[part].astype(np.uint32))],
            pa.schema([("group", pa.int64()), ("start", pa.binary()), ("count", pa.binary())]))


def first_places(hashes: np.ndarray, owner: np.ndarray, tie: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of spans with equal hashes, those in the least document (``owner``, then
    ``tie``): their numbers, and for each the number of its different string."""
    by = np.lexsort((tie, owner, hashes))
    hashes, owner, tie = hashes[by], owner[by], tie[by]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    number = np.cumsum(new) - 1
    first = np.flatnonzero(new)[number]
    kept = (owner == owner[first]) & (tie == tie[first])
    return by[kept], number[kept]


class Group:
    """Documents of one group in a fixed order, with their text as one array."""

    def __init__(self, table: pa.Table):
        text = pc.fill_null(table.column("text"), "")
        order = pc.sort_indices(pa.table({"doc_id": table.column("order"), "text": text}),
                                [("doc_id", "ascending"), ("text", "ascending")])
        self.batch = pa.RecordBatch.from_arrays(
            [table.column(name).take(order).combine_chunks() for name in ("row", "order")]
            + [text.take(order).combine_chunks().cast(pa.large_string())], ["row", "order", "text"])

    def parts(self, length: int) -> Iterator[tuple]:
        """Slices that fit the processor's cache: first row, bytes, offsets, rolling hash and stretches."""
        row = 0
        for part in slices(self.batch, "text", 1 << 18):
            data, offsets = text_bytes(part.column(2))
            rolling = RollingHash(data)
            yield row, data, offsets, rolling, *stretches(rolling, offsets, length)
            row += len(part)


def remove_repeats(docs: DataFrame, length: int = 50, hot_stretches: int = HOT_STRETCHES, whole_characters: bool = False) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ...) without repeated text: ``row`` (the other
    columns), ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``
    (removed runs).

    A byte goes if a string of ``length`` bytes that covers it also starts in a
    document with a smaller ``doc_id``; strings are taken from the input, and text
    that repeats only within a document stays. A null text counts as empty. A null
    ``doc_id`` comes first; rows with equal ids are separate documents, in the order
    of their texts, so of repeated rows the first keeps its text.

    With ``whole_characters``, ``kept`` is UTF-8 text: a character of which only some
    bytes remain is left out.
    """
    docs = docs.select(F.struct(*[docs[name] for name in docs.columns if name != "text"]).alias("row"),
                       F.coalesce("doc_id", F.lit(-(1 << 63))).alias("order"), "text")
    n_groups = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    n_buckets = n_groups * GROUP_BYTES // BUCKET_BYTES + 1
    docs = docs.withColumn("group", F.pmod(F.xxhash64("order", "text"), F.lit(n_groups))).repartition("group")

    def buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(20)) % np.uint64(n_buckets)

    def anchors(table: pa.Table) -> pa.Table:
        group = Group(table)
        seen, rows, wholes = [], [], []
        for row, _, offsets, rolling, hashes, first, last in group.parts(length):
            seen.append(hashes)
            wholes.append(rolling.spans(first, last + length))
            rows.append(np.searchsorted(offsets, first, "right") + row)
        hashes, rows = np.concatenate(seen or [np.zeros(0, np.uint64)]), np.concatenate(rows or [np.zeros(0, np.int64)])
        by = np.argsort(hashes, kind="stable")
        hashes, rows = hashes[by], rows[by]
        new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
        several = np.minimum.reduceat(rows, new) != np.maximum.reduceat(rows, new) if len(new) else np.zeros(0, bool)
        number = np.repeat(np.arange(len(new)), np.diff(np.concatenate([new, [len(hashes)]])))
        some = np.flatnonzero(several[number])
        _, one = np.unique(np.concatenate(wholes or [np.zeros(0, np.uint64)])[by[some]], return_index=True)
        different = np.bincount(number[some[one]], minlength=len(new)).astype(np.uint32)
        hashes = hashes[new]
        found = []
        bucket = buckets(hashes)
        by = np.argsort(bucket, kind="stable")
        for part in np.split(by, np.flatnonzero(np.diff(bucket[by])) + 1) if len(by) else []:
            found.append({"bucket": int(bucket[part[0]]), "group": table.column("group")[0].as_py(),
                          "hashes": hashes[part].tobytes(), "several": hashes[part][several[part]].tobytes(),
                          "different": different[part][several[part]].tobytes()})
        return pa.Table.from_pylist(found, pa.schema([("bucket", pa.int64()), ("group", pa.int64()),
                                                      ("hashes", pa.binary()), ("several", pa.binary()), ("different", pa.binary())]))

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, "bucket"):
            each = [np.frombuffer(x, np.uint64) for x in rows.column(2).to_pylist()]
            every = np.sort(np.concatenate(each + [np.frombuffer(x, np.uint64) for x in rows.column(3).to_pylist()]))
            twice = every[1:][every[1:] == every[:-1]]  # in two groups, or in two documents of one
            if len(twice):
                twice = twice[np.concatenate([[True], twice[1:] != twice[:-1]])]
                found = [x[among(x, twice)] for x in each]
                # Different stretches: as counted in groups where several documents have the anchor, one in others.
                several, different = (np.frombuffer(b"".join(rows.column(k).to_pylist()), kind) for k, kind in ((3, np.uint64), (4, np.uint32)))
                total = np.bincount(np.searchsorted(twice, several), different.astype(np.int64) - 1, len(twice))
                for x in found:
                    total[np.searchsorted(twice, x)] += 1
                hot = twice[total > hot_stretches]
                yield pa.RecordBatch.from_arrays([rows.column(1), pa.array([x.tobytes() for x in found], pa.binary()),
                                                  pa.array([x[among(x, hot)].tobytes() for x in found], pa.binary())], ["group", "hashes", "hot"])

    def pieces(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([("bucket", pa.int64())] + [(name, pa.binary()) for name in ["bytes", *dict(PIECES), "string"]])
        if not len(left) or not len(right):
            return schema.empty_table()
        group, number = Group(left), left.column("group")[0].as_py()
        known, hot = (np.sort(np.frombuffer(b"".join(right.column(name).to_pylist()), np.uint64)) for name in ("hashes", "hot"))
        ids = group.batch.column(1).to_numpy()
        texts, table, strings, found, shrink = [], [], [], [], ZstdCompressor(level=1).compress
        for row, data, offsets, rolling, hashes, first, last in group.parts(length):
            at, apart = among(hashes, known), among(hashes, hot)
            if apart.any():
                n = last[apart] - first[apart] + 1
                begin = np.arange(int(n.sum())) + np.repeat(first[apart] - (np.cumsum(n) - n), n)
                doc = np.searchsorted(offsets, begin, "right") - 1
                strings.append(np.stack([rolling.spans(begin, begin + length).view(np.int64), doc + row, begin - offsets[doc]]))
                at &= ~apart
            if at.any():
                first, sizes = first[at], last[at] - first[at] + length
                doc = np.searchsorted(offsets, first, "right") - 1
                texts.append(take_spans(data, first, sizes))
                table.append(np.stack([hashes[at].view(np.int64), rolling.spans(first, first + sizes).view(np.int64), sizes, doc + row,
                                       first - offsets[doc]]))
        if strings:
            string, row, start = np.concatenate(strings, axis=1)
            kept, _ = first_places(string.view(np.uint64), ids[row], row)
            bucket = buckets(string[kept].view(np.uint64)).astype(np.int64)
            by = np.argsort(bucket, kind="stable")
            for part in np.split(by, np.flatnonzero(np.diff(bucket[by])) + 1):
                k = kept[part]
                found.append({"bucket": int(bucket[part[0]])} | _pack(
                    string=string[k], owner=ids[row[k]], group=np.full(len(k), number), start=(row[k] << 32) | start[k]))
        if not table:
            return pa.Table.from_pylist(found, schema)
        text, (anchor, whole, sizes, row, start) = np.concatenate(texts), np.concatenate(table, axis=1)
        starts = np.cumsum(sizes) - sizes
        kept, _ = first_places(whole, ids[row], row)
        bucket = buckets(anchor[kept].view(np.uint64)).astype(np.int64)
        by = np.argsort(bucket, kind="stable")
        for part in np.split(by, np.flatnonzero(np.diff(bucket[by])) + 1):
            k = kept[part]
            found.append({"bucket": int(bucket[part[0]])} | _pack(
                part=(anchor[k] >> 4).astype(np.uint16), sizes=sizes[k].astype(np.uint32), owner=ids[row[k]],
                group=np.full(len(k), number), start=(row[k] << 32) | start[k])
                | {"bytes": shrink(take_spans(text, starts[k], sizes[k]).tobytes())})
        return pa.Table.from_pylist(found, schema)

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, "bucket"):
            single = rows.filter(pc.is_valid(rows.column("string")))
            if len(single):
                string, owner, group, start = (np.frombuffer(b"".join(single.column(name).to_pylist()), kind) for name, kind in (
                    ("string", np.uint64), ("owner", np.int64), ("group", np.int64), ("start", np.int64)))
                kept, _ = first_places(string, owner, (group << 40) | (start >> 32))
                yield from owned_rows(group[kept], start[kept], np.ones(len(kept)))
            rows = rows.filter(pc.is_null(rows.column("string")))
            if not len(rows):
                continue
            read = {name: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind) for name, kind in PIECES}
            texts = [*map(ZstdDecompressor().decompress, rows.column("bytes").to_pylist()), b"\0"]  # a byte follows each piece
            read["bytes"] = np.frombuffer(b"".join(texts), np.uint8)
            sizes = read["sizes"].astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            # A large bucket is cut by anchors, which never share a string.
            part = read["part"] % np.uint16(min(len(read["bytes"]) // SORTED_BYTES + 1, 65535))
            for number in range(int(part.max()) + 1):
                some = np.flatnonzero(part == number)
                if len(some):
                    yield from owned_places(read, some, starts, sizes)

    def owned_places(read: dict, some: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum(sizes[some])
        hashes = RollingHash(take_spans(read["bytes"], starts[some], sizes[some])).spans(ends - sizes[some], ends)
        tie = (read["group"] << 40) | (read["start"] >> 32)
        kept, string = first_places(hashes, read["owner"][some], tie[some])
        kept = some[kept]
        one = np.flatnonzero(np.concatenate([[True], string[1:] != string[:-1]]))  # each string once
        size, begin = sizes[kept[one]], starts[kept[one]]
        # No byte of UTF-8 is 255, so one more than each byte leaves 0 for the ends.
        bounds = np.concatenate([[0], np.cumsum(size + 1)])
        text = take_spans(read["bytes"], begin, size + 1) + np.uint8(1)
        text[bounds[1:] - 1] = 0
        order, equal = equal_prefixes(text, length)
        piece = segment_ids(bounds)[order]
        place = order - bounds[piece]
        full = place <= size[piece] - length
        piece, place, equal = piece[full], place[full], equal[full]
        _, document = np.unique(np.stack([read["owner"][kept[one]], tie[kept[one]]], 1), axis=0, return_inverse=True)
        document = document.ravel()[piece]
        new = np.flatnonzero(np.concatenate([[True], equal[1:] != equal[:-1]]))
        least = np.repeat(np.minimum.reduceat(document, new), np.diff(np.concatenate([new, [len(equal)]])))
        mine = document == least
        flags = np.zeros(len(text) + 1, np.int8)
        flags[bounds[piece[mine]] + place[mine]] = 1
        edges = np.diff(np.concatenate([[0], flags]))
        run, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        # A string may stand at several places of its document.
        of = np.searchsorted(bounds, run, "right") - 1
        places = np.concatenate([one, [len(kept)]])
        times = np.diff(places)[of]
        copy = kept[np.arange(int(times.sum())) + np.repeat(places[of] - (np.cumsum(times) - times), times)]
        start = read["start"][copy] + np.repeat(run - bounds[of], times)
        count, group = np.repeat(end - run, times), read["group"][copy]
        yield from owned_rows(group, start, count)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([left.schema.field("row"), ("kept", pa.binary()), ("n_bytes", pa.int64()),
                            ("n_removed", pa.int64()), ("n_spans", pa.int64())])
        if not len(left):
            return schema.empty_table()
        group = Group(left)
        known, start, count = (np.frombuffer(b"".join(x for x in right.column(name).to_pylist() if x), kind) for name, kind in (
            ("hashes", np.uint64), ("start", np.int64), ("count", np.uint32)))
        known, by = np.sort(known), np.argsort(start)
        start, count = start[by], count[by].astype(np.int64)
        kept, sums = [], []
        for row, data, offsets, _, hashes, first, last in group.parts(length):
            gone = np.zeros(len(data) + 1, np.int32)  # strings that begin here or end before here
            at = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes if len(known) else slice(0, 0)
            np.add.at(gone, first[at], 1)
            np.add.at(gone, last[at] + 1, -1)
            a, b = np.searchsorted(start, [row << 32, (row + len(offsets) - 1) << 32])
            own = offsets[(start[a:b] >> 32) - row] + (start[a:b] & 0xFFFFFFFF)
            np.add.at(gone, own, -1)
            np.add.at(gone, own + count[a:b], 1)
            begin = np.concatenate([[0], np.cumsum(np.cumsum(gone[:-1]) > 0)])
            covered = begin[1:] > begin[np.maximum(np.arange(1, len(data) + 1) - length, 0)]
            edge = covered & ~np.concatenate([[False], covered[:-1]])
            inner = offsets[1:-1][offsets[1:-1] < len(data)]
            edge[inner] = covered[inner]  # a run ends with its document
            removed, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (covered, edge))
            sums.append(np.stack([np.diff(offsets), np.diff(removed[offsets]), np.diff(spans[offsets])]))
            rest, places = data[~covered].tobytes(), (offsets - removed[offsets]).tolist()
            parts = [rest[x:y] for x, y in zip(places, places[1:])]
            kept += [x.decode("utf-8", "ignore").encode() for x in parts] if whole_characters else parts
        n_bytes, n_removed, n_spans = np.concatenate(sums, axis=1)
        return pa.Table.from_arrays([group.batch.column(0), pa.array(kept, pa.binary()), pa.array(n_bytes),
                                     pa.array(n_removed), pa.array(n_spans)], schema=schema)

    by_group = docs.groupBy("group")
    seen = by_group.applyInArrow(anchors, "bucket long, group long, hashes binary, several binary, different binary")
    again = (seen.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(repeated, "group long, hashes binary, hot binary"))
    sent = by_group.cogroup(again.groupBy("group")).applyInArrow(
        pieces, "bucket long, bytes binary, part binary, sizes binary, owner binary, group binary, start binary, string binary")
    firsts = sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        owned, "group long, start binary, count binary")
    nothing = F.lit(None).cast("binary")
    facts = again.select("group", "hashes", nothing.alias("start"), nothing.alias("count")).unionByName(
        firsts.select("group", nothing.alias("hashes"), "start", "count"))
    results = StructType([docs.schema["row"]]).add("kept", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        results = results.add(name, "long")
    return by_group.cogroup(facts.groupBy("group")).applyInArrow(cut, results)


def drop_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with repeated text removed from ``text``; the columns stay. A character
    of which only some bytes remain goes too, and ``n_chars``, if there, is counted anew.

    The task that cuts the texts also mends them, so it needs no second Python worker.
    """
    cut = remove_repeats(docs, length, whole_characters=True).select("row", F.col("kept").cast("string").alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text")}
    return cut.select(*[new[name].cast(kind).alias(name) if name in new else F.col("row")[name].alias(name)
                        for name, kind in docs.dtypes])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without text that an earlier one has."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeats(docs.select("doc_id", "text")).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
