"""Removal of long passages that stand more than once in a corpus, by a family of suffix arrays.

A suffix array lists text positions in the order of the text that follows, so
that equal beginnings stand side by side and one scan over neighbours finds
every repeat.  Four things make it fit for a large corpus:

- The order is that of fingerprints, not of letters; neighbours are equal
  either way, and entries need no text beside them.
- The array is sparse.  Every stretch of ``length`` bytes is named after the
  piece in it with the lowest fingerprint.  Neighbouring stretches mostly share
  that piece, so a run of them is one entry.  Equal stretches have equal names.
- Arrays form levels of 1, 2, 4, ... batches.  A new batch is merged with the
  levels it fills up, and scanned against the others (``SuffixLevels``).
- Runs that share their name but not their whole text are cut out and indexed
  again under longer pieces, in shorter runs, until single stretches are
  compared.

Arrays are sorted by range with the position as the last key, so copies of one
passage spread over tasks however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questline.llm.bpe import texts_of
from questline.llm.frames import mapped_schema, settled, written

# Share of a stretch that its naming piece takes up, from one index to the next finer one.
PIECES = (0.25, 0.75, 0.96, 1.0)
# Bytes hashed at once.
SEGMENT = 1 << 20
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SPREAD = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


@lru_cache(2)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, powers of ``base``, and their inverses, modulo 2**64."""
    values = np.random.default_rng(base).integers(0, 1 << 64, 256, dtype=np.uint64)
    powers, inverses = (np.cumprod(np.full(size, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
    return values, powers, inverses


class Fingerprints:
    """Fingerprints of any stretches of ``data``, from running sums of its bytes times rising powers."""

    def __init__(self, data: np.ndarray, base: int, size: int):
        values, powers, self.inverses = _powers(base, size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[end] - self.sums[start]) * self.inverses[start])

    def every(self, length: int) -> np.ndarray:
        """Those of all stretches of ``length`` bytes."""
        n = len(self.sums) - length
        return self._mixed((self.sums[length:] - self.sums[:n]) * self.inverses[:n])

    @staticmethod
    def _mixed(value: np.ndarray) -> np.ndarray:
        value = (value ^ value >> HALF) * SPREAD
        return value ^ value >> HALF


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _naming_pieces(pieces: np.ndarray, names: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Positions of the first, second and last naming piece of each run, and whether there is a second."""
    covered = np.diff(start, append=len(names)) + width - 1  # pieces of each run, laid end to end
    first = np.cumsum(covered) - covered
    places = np.repeat(start - first, covered) + np.arange(int(covered.sum()))
    named = np.flatnonzero(pieces[places] == np.repeat(names[start], covered))
    at = np.searchsorted(named, first)
    last = np.append(at[1:], len(named)) - 1
    return *(places[named[i]] for i in (at, np.minimum(at + 1, last), last)), last > at


def runs_of(texts: list[bytes], length: int, piece: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of stretches with the same name: ``text`` (number), ``start``, ``n``, ``name``, ``whole``, ``period``.

    ``whole`` is a fingerprint of all text that the run covers.  ``period``
    tells after how many bytes every stretch of the run repeats: 0 for never,
    -1 if some may repeat, as the naming piece stands in the run more than
    once.  The texts are hashed as one, and stretches across their borders
    left out.
    """
    data, width = np.frombuffer(b"".join(texts), np.uint8), length - piece + 1
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    for low in range(0, len(data) - length + 1, SEGMENT):
        part = data[low : low + SEGMENT + length - 1]
        pieces = Fingerprints(part, BASES[0], SEGMENT + length).every(piece)
        names = _lowest(pieces, width)
        borders = np.concatenate([[0], begins - low, ends - length + 1 - low])
        changes = np.flatnonzero(names[1:] != names[:-1]) + 1
        start = np.unique(np.concatenate([changes, borders[(borders >= 0) & (borders < len(names))]]))
        last = np.append(start[1:], len(names))
        first_piece, _, last_piece, again = _naming_pieces(pieces, names, start, width)
        # Where naming pieces repeat, the text from the first to the last is mostly periodic: a run of its own.
        inner = np.concatenate([first_piece[again], last_piece[again] + piece - length + 1])
        fits = (inner > np.tile(start[again], 2)) & (inner < np.tile(last[again], 2))
        start = np.union1d(start, inner[fits])
        n, text = np.diff(start, append=len(names)), np.searchsorted(ends, start + low, "right")
        inside = start + low + length <= ends[text]
        first_piece, second_piece, _, again = _naming_pieces(pieces, names, start, width)
        start, n, text, again, period = (x[inside] for x in (start, n, text, again, second_piece - first_piece))
        if not len(start):
            continue
        name = names[start]
        prints, end = Fingerprints(part, BASES[1], SEGMENT + length), start + n + length - 1
        periodic = again & (n >= 2 * period) & (prints.of(start, end - period) == prints.of(start + period, end))
        whole = prints.of(start, end if piece < length else start + length)
        yield text, start + low - begins[text], n, name.view(np.int64), whole.view(np.int64), np.where(periodic, period, -again.astype(np.int32))


def sampled_suffixes(texts: DataFrame, length: int, piece: int) -> DataFrame:
    """Index entries of ``texts`` (``key``, ``data``), unsorted."""
    schema = mapped_schema(texts, ["key"], "start int, n int, name long, whole long, period int")
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
                for text, *run in runs_of(part.column(1).to_pylist(), length, piece):
                    columns = [pa.array(values, t) for values, t in zip(run, types)]
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), *columns], names=schema.names)

    return texts.filter(F.octet_length("data") >= length).select("key", "data").mapInArrow(sample, schema)


def _compared(batch: pa.RecordBatch, before: tuple | None, after: tuple | None) -> pa.RecordBatch:
    """``batch`` with the outcome of comparing each entry with both neighbours; None is an unknown neighbour."""
    name, whole, period = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("name", "whole", "period"))
    name, whole = (np.concatenate([[(before or (0, 0))[i]], x, [(after or (0, 0))[i]]]) for i, x in enumerate((name, whole)))
    same_name = name[1:] == name[:-1]
    equal = same_name & (whole[1:] == whole[:-1])
    apart = same_name & ~equal
    for end, neighbour in ((0, before), (-1, after)):
        if neighbour is None:
            equal[end], apart[end] = False, True
    copied = equal[1:] | equal[:-1] | (period > 0)
    unclear = apart[1:] | apart[:-1] | ((period < 0) & ~copied)
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(copied), pa.array(unclear)], names=[*ENTRY, "copied", "unclear"])


ENTRY = ["key", "start", "n", "name", "whole", "period"]


def merged_array(parts: Iterable[DataFrame]) -> DataFrame:
    """The suffix array of all entries, each with what a scan over its neighbours tells.

    ``copied``: all of the run stands elsewhere too.  ``unclear``: an entry of
    the same name covers other text, or lies beyond the border of the task, so
    single stretches may or may not be repeated.  Of copies beside other text
    at least one is unclear, to compare with.
    """
    entries = reduce(DataFrame.unionByName, [p.select(*ENTRY) for p in parts])
    order = ["name", "whole", "key", "start"]
    schema = mapped_schema(entries, ENTRY, "copied boolean, unclear boolean")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = before = None
        for batch in filter(len, batches):
            first, last = (tuple(batch.column(c)[i].as_py() for c in ("name", "whole")) for i in (0, -1))
            if waiting is not None:
                yield _compared(waiting, before, first)
                before = end
            waiting, end = batch, last
        if waiting is not None:
            yield _compared(waiting, before, None)

    return entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(scan, schema)


class SuffixLevels:
    """Suffix arrays of 1, 2, 4, ... batches of texts, none of a size twice, like the digits of a binary counter.

    Each entry takes part in as many merges as there are levels, so the work
    for n batches grows with n log n, not with its square.
    """

    def __init__(self, length: int, piece: int):
        self.length, self.piece = length, piece
        self.levels: dict[int, DataFrame] = {}
        self.scans: list[DataFrame] = []

    def add(self, texts: DataFrame) -> None:
        """Index a batch of ``texts`` (``key``, ``data``) and look for its passages in all earlier ones."""
        new = written(sampled_suffixes(texts, self.length, self.piece), "suffixes")
        level, merging = 0, [new]
        while level in self.levels:
            merging.append(self.levels.pop(level))
            level += 1
        for larger in self.levels.values():
            self.scans.append(written(merged_array([new, larger]).filter("copied OR unclear"), "suffix-matches"))
        self.levels[level] = written(merged_array(merging), "suffix-array")

    def matches(self) -> DataFrame:
        """Entries of all batches that are ``copied`` or ``unclear``."""
        return reduce(DataFrame.unionByName, [*self.scans, *(a.filter("copied OR unclear") for a in self.levels.values())])


def _spans(entries: DataFrame, length: int) -> DataFrame:
    """Bytes covered by the stretches of ``entries``, counted from the start of the document."""
    first = F.col("key.at") + F.col("start")
    return entries.select("key.row", first.alias("start"), (first + F.col("n") + length - 1).alias("end"))


def repeated_spans(batches: Iterable[DataFrame], length: int) -> DataFrame:
    """Spans (``row``, ``start``, ``end``) of all stretches of ``length`` bytes that stand more than once.

    ``batches`` hold ``row``, a struct that tells texts apart, and ``data``.
    Spans of one text may overlap.
    """
    sizes = sorted({max(1, round(length * share)) for share in PIECES})
    texts = [b.select(F.struct("row", F.lit(0).alias("at")).alias("key"), "data") for b in batches]
    index = SuffixLevels(length, sizes[0])
    for batch in texts:
        index.add(batch)
    texts, found = reduce(DataFrame.unionByName, texts), index.matches()
    spans = [_spans(found.filter("copied"), length)]
    for piece in sizes[1:]:
        # Cut the unclear runs out of their texts, and index them under longer pieces.  One period stands for all.
        n = F.when(F.col("period") > 0, F.col("period")).otherwise(F.col("n"))
        runs = found.filter("unclear").select("key", "start", n.alias("n")).distinct()
        data = F.substring("data", F.col("start") + 1, F.col("n") + length - 1)
        cut = F.struct("key.row", (F.col("key.at") + F.col("start")).alias("at"))
        texts = written(texts.join(runs, "key").select(cut.alias("key"), data.alias("data")), "unclear-texts")
        found = written(merged_array([written(sampled_suffixes(texts, length, piece), "suffixes")]).filter("copied OR unclear"), "suffix-matches")
        spans.append(_spans(found.filter("copied"), length))
    # Single stretches now: a repeated name is a repeat, and only neighbours in different tasks have not met.
    borders = found.filter("unclear AND NOT copied")
    repeated = found.filter("unclear").groupBy("name", "whole").agg(F.count("*").alias("entries")).filter("entries > 1")
    spans.append(_spans(borders.join(repeated, ["name", "whole"], "left_semi"), length))
    return reduce(DataFrame.unionByName, spans)


def _row(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))


def without_repeated_passages(docs: DataFrame, length: int = 400, batches: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The bytes of every text without those in a stretch of ``length`` bytes that also starts anywhere else.

    Returns one row per input row: ``id_col``, ``n_bytes``, ``removed`` (spans
    of bytes, ends exclusive, in order and apart) and ``kept`` (binary, as a
    cut may fall inside a character).  All copies go, the first one too; a
    stretch may repeat within its own text, overlapping itself.  Matches never
    cross texts.  Null texts count as empty, and shorter ones than ``length``
    stay whole.  Rows that repeat both id and text are copies of each other.
    The table is indexed in ``batches`` parts; the result doesn't depend on
    how many.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(_row(id_col, text_col).alias("row"), F.encode(text, "UTF-8").alias("data"))
    parts = [rows.filter(F.pmod(F.xxhash64("row.id"), F.lit(batches)) == i) for i in range(batches)]
    spans = settled(docs.sparkSession, "repeated-spans", lambda: repeated_spans(parts, length).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    schema = mapped_schema(docs, [id_col], "n_bytes long, removed array<struct<start:int,end:int>>, kept binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
                texts = [t.encode("utf-8", "surrogatepass") for t in texts_of(part.column(1))]
                removed = _joined(part.column(2))
                kept = [_without(text, spans) if spans else text for text, spans in zip(texts, removed.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, texts), pa.int64()), removed, pa.array(kept, pa.binary())], names=schema.names
                )

    joined = docs.select(id_col, text_col, _row(id_col, text_col).alias("row")).join(spans, "row", "left")
    return joined.select(id_col, text_col, "spans").mapInArrow(cut, schema)


def _joined(spans: pa.ListArray) -> pa.ListArray:
    """Each text's spans in order, overlapping and touching ones as one; none where there is null."""
    counts = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
    text, flat = np.repeat(np.arange(len(spans)), counts) << 32, spans.flatten()
    start, end = (text + flat.field(i).to_numpy() for i in (0, 1))
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    opens = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]])[: len(start)])
    start, end = start[opens], end[np.append(opens[1:], len(start))[: len(opens)] - 1]
    offsets = np.searchsorted(start, np.arange(len(spans) + 1) << 32)
    low = (1 << 32) - 1
    fields = [pa.array(values & low, pa.int32()) for values in (start, end)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "end"]))


def _without(text: bytes, spans: list[dict]) -> bytes:
    borders = [0, *(border for span in spans for border in (span["start"], span["end"])), len(text)]
    return b"".join(text[low:high] for low, high in zip(borders[::2], borders[1::2]))
