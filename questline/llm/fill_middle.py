"""Fill-in-the-middle training texts, made and undone by rotating blocks in place.

A text is cut in three at token borders.  Sentinels go in front of each part,
and parts change places by rotation: turning a block around, and each half of
it again, exchanges the halves without a second buffer.  The inverse rotation
brings the text back exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.llm.frames import mapped_schema

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = (PREFIX, SUFFIX, MIDDLE)
LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
# Texts turned into Python objects at once.
SLICE = 512


def rotate(buffer: np.ndarray, low: int, border: int, high: int) -> None:
    """Exchange the blocks ``low:border`` and ``border:high`` by three reversals."""
    for start, end in ((low, border), (border, high), (low, high)):
        buffer[start:end] = buffer[start:end][::-1]


def token_starts(text: np.ndarray) -> np.ndarray:
    """Byte positions at which a run of letters or any other character begins."""
    letter = LETTER[text]
    inside = (text & 0xC0) == 0x80  # later bytes of a character
    inside[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


def _points(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


@dataclass
class Rotated:
    n: int
    form: str
    output: bytes
    prefix_chars: int | None = None
    middle_chars: int | None = None


def transform(data: bytes, draws: list[int], plain_from: int, spm_below: int) -> Rotated:
    """Cut and rotate one text; ``draws`` are four random numbers: two cuts, whether to do it, and the order."""
    text = np.frombuffer(data, np.uint8)
    starts = token_starts(text)
    n = len(starts)
    if not n or draws[2] % 100 >= plain_from or any(s in data for s in SENTINELS):
        return Rotated(n, "plain", data)
    cuts = sorted(draw % (n + 1) for draw in draws[:2])
    first, second = (int(starts[c]) if c < n else len(data) for c in cuts)
    buffer = bytearray(data)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = len(PREFIX) + first, len(PREFIX) + len(MIDDLE) + second
    form = "spm" if draws[3] % 100 < spm_below else "psm"
    rotate(np.frombuffer(buffer, np.uint8), middle if form == "psm" else 0, suffix, len(buffer))
    return Rotated(n, form, bytes(buffer), _points(text[:first]), _points(text[first:second]))


def restore(data: bytes, form: str) -> bytes:
    """The text that ``transform`` was given."""
    if form == "plain":
        return data
    buffer = bytearray(data)
    if form == "psm":  # prefix, suffix, middle
        low, border = data.index(SUFFIX), data.index(MIDDLE)
    else:  # suffix, prefix, middle
        low, border = 0, data.index(PREFIX)
    rotate(np.frombuffer(buffer, np.uint8), low, border, len(buffer))
    for sentinel in SENTINELS:
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def fill_in_middle(
    docs: DataFrame, seed: int = 1, percent: int = 90, spm_percent: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``percent`` of the texts rearranged for fill-in-the-middle training, the others as they are.

    Returns one row per input row: ``id_col``, ``n`` (tokens: runs of letters,
    and every other character), ``form``, ``prefix_chars``, ``middle_chars``
    (null if plain) and ``output``.  ``psm`` is prefix, suffix, middle; ``spm``
    is suffix, prefix, middle, in ``spm_percent`` of the rearranged texts.
    Cuts depend on ``seed`` and the id alone, so a run can be repeated; rows
    with equal ids get equal draws, and a null id draws like an empty one.
    Texts that hold a sentinel stay plain, as do empty and null ones, whose
    output is empty.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    schema = mapped_schema(docs, [id_col], "n long, form string, prefix_chars long, middle_chars long, output string")
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            draws = [[int(d[i : i + 8], 16) for i in range(0, 32, 8)] for d in part.column(2).to_pylist()]
            done = [transform(data, draw, percent, spm_percent) for data, draw in zip(_bytes(part.column(1)), draws)]
            columns = [pa.array([getattr(d, name) for d in done], t) for name, t in zip(schema.names[1:], types)]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns, _strings(d.output for d in done)], names=schema.names)

    return docs.select(id_col, F.coalesce(text_col, F.lit("")), drawn).mapInArrow(run, schema)


def restored(outputs: DataFrame, name: str = "restored") -> DataFrame:
    """Results of ``fill_in_middle`` with the text behind each ``output``, in the new column ``name``."""
    rows = outputs.drop(name)
    output, form = rows.columns.index("output"), rows.columns.index("form")
    schema = mapped_schema(rows, rows.columns, f"`{name}` string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            texts = map(restore, _bytes(part.column(output)), part.column(form).to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, _strings(texts)], names=schema.names)

    return rows.mapInArrow(run, schema)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, SLICE) for batch in batches for i in range(0, len(batch), SLICE))


def _bytes(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_binary()).to_pylist()


def _strings(texts: Iterable[bytes]) -> pa.Array:
    return pa.array(list(texts), pa.binary()).view(pa.string())
