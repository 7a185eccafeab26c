"""Quality rules for documents: length, repetition and compression bands.

A text that a general compressor shrinks far more than others of its length is
repetitive or made from a few symbols; one that hardly shrinks is noise. The
whole text and its fixed-size chunks are compressed with zstandard, and each
ratio (bytes before / bytes after) must lie within a band. Longer texts give
the compressor more to refer back to, so the band of the whole text depends on
its length; that of a chunk is fixed. Scripts that take several bytes a letter
shrink more without being repetitive, so upper limits grow with the bytes per
character. They lie well above prose; only text full of symbols, such as link
bars and broken markup, is held to closer ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.raw import table_path


@dataclass(frozen=True)
class CompressionBands:
    """Highest and lowest ratios of acceptable text.

    ``highest`` and ``symbols_highest`` list (bytes, ratio) points, joined by
    straight lines over the logarithm of the length. The second and
    ``symbols_chunk_highest`` hold for texts with more than ``symbols`` symbols a
    word. All upper limits are for one byte a character and grow with the text's
    own number to the power ``width``: the same prose in letters of two bytes
    shrinks 1.4 times as far, in letters of three 1.8 times.
    """

    highest: tuple[tuple[int, float], ...] = (
        (256, 2.8), (1024, 3.4), (4096, 4.0), (16384, 4.6), (131072, 5.5), (1048576, 6.5))
    symbols: float = 0.3
    symbols_highest: tuple[tuple[int, float], ...] = (
        (256, 1.88), (512, 1.94), (1024, 2.08), (2048, 2.20), (4096, 2.33), (8192, 2.45),
        (16384, 2.55), (32768, 2.65), (131072, 2.90), (1048576, 3.60))
    lowest: float = 1.15
    chunk_bytes: int = 1024
    chunk_highest: float = 3.4
    symbols_chunk_highest: float = 2.02
    chunk_lowest: float = 1.25
    width: float = 0.6
    level: int = 3

    def limits(self, n_bytes: int, n_chars: int, symbols: float) -> tuple[float, float]:
        """The highest ratios of a whole text with ``symbols`` symbols a word, and of its chunks."""
        many = symbols > self.symbols
        x, y = zip(*(self.symbols_highest if many else self.highest))
        width = (n_bytes / max(n_chars, 1)) ** self.width
        return (width * float(np.interp(np.log2(max(n_bytes, 1)), np.log2(x), y)),
                width * (self.symbols_chunk_highest if many else self.chunk_highest))


def _repeat_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    twice = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= twice
    return int(covered.sum())


def _measure(text: str, bands: CompressionBands, compressor) -> tuple:
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode("utf-8", "surrogatepass"))
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    repeats = _repeat_words(words)
    failed = n < 50 or 100 * repeats > 50 * n

    def ratio(part: bytes) -> float:
        return len(part) / len(compressor.compress(part)) if part else 0.0

    whole, step = ratio(data), bands.chunk_bytes
    chunks = [ratio(data[i:i + step]) for i in range(0, len(data) - step + 1, step)]
    chunk = float(np.median(chunks)) if chunks else None
    highest, chunk_highest = bands.limits(len(data), len(text), symbols / max(n, 1))
    fits = bands.lowest <= whole <= highest and (chunk is None or bands.chunk_lowest <= chunk <= chunk_highest)
    return (n, word_chars, symbols, len(lines) - len(set(lines)), repeats, failed, not failed and fits, whole, chunk)


MEASURES = pa.schema([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("ratio", pa.float64()),
    ("chunk_ratio", pa.float64())])
MEASURES_DDL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "base_failed boolean, kept boolean, ratio double, chunk_ratio double")


def quality(text: Column, bands: CompressionBands = CompressionBands()) -> Column:
    """A struct of each whole text's measures, with the verdict ``kept``.

    A text is kept if it has at least 50 words, at most half of them in repeated
    3-word windows, and both compression ratios within ``bands`` (``chunk_ratio``
    is the median over whole chunks, null for a text shorter than one). A null
    text counts as empty, which is not kept. Rows are judged one by one, so
    repeated rows get equal verdicts.
    """

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import zstandard

        compressor = zstandard.ZstdCompressor(level=bands.level)
        for texts in batches:
            rows = [_measure(text.as_py() or "", bands, compressor) for text in texts]
            columns = zip(*rows) if rows else [[]] * len(MEASURES)
            yield pa.StructArray.from_arrays(
                [pa.array(list(column), field.type) for column, field in zip(columns, MEASURES)], fields=list(MEASURES))

    return F.arrow_udf(judge, MEASURES_DDL)(text)


def keep_good(docs: DataFrame, bands: CompressionBands = CompressionBands()) -> DataFrame:
    """The rows of ``docs`` whose text passes all quality rules; every column stays as it is."""
    return docs.where(quality(F.col("text"), bands).kept)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return docs.select("doc_id", quality(F.col("text")).alias("quality")).select("doc_id", "quality.*")
