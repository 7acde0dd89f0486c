"""Token counts of whole texts under a byte-level BPE vocabulary.

Every word is merged with a heap of its adjacent pairs and a linked list of
its symbols.  Each merge removes one symbol, so the count is the number of
bytes minus the number of merges, and no token ids are produced.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from questline.llm.bpe import SPACED_PIECES, SPACED_WORDS, MergeTable, is_one_word, load_merge_table, merge_word, texts_of
from questline.llm.frames import mapped_schema

# Distinct pieces whose counts a task remembers; beyond it, the memory starts afresh.
MEMO_WORDS = 400_000


class WordCounts(dict):
    """Token count of each word seen so far, computed on first use."""

    def __init__(self, table: MergeTable):
        super().__init__()
        self.merges, self.made = table.merges, table.made
        self.byte_ids = [table.symbols[c] for c in table.alphabet]

    def __missing__(self, word: str) -> int:
        ids = self.byte_ids
        symbols = [ids[b] for b in word.encode("utf-8", "surrogatepass")]
        count = self[word] = len(symbols) - merge_word(symbols, self.merges, self.made)
        return count


class PieceCounts(dict):
    """Token count of each piece of text between white space: the sum over its words."""

    def __init__(self, table: MergeTable):
        super().__init__()
        self.table = table
        self.words = WordCounts(table)
        self.find_words = regex.compile(SPACED_WORDS).findall

    def __missing__(self, piece: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
            self.words.clear()
        count = self[piece] = self.words[piece] if is_one_word(piece) else sum(map(self.words.__getitem__, self.find_words(piece)))
        return count

    def of_text(self, text: str) -> int:
        total = 0
        for i, stretch in enumerate(self.table.split_specials(text)):
            total += 1 if i % 2 else sum(map(self.__getitem__, SPACED_PIECES.findall(stretch)))
        return total


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    One row per input row, repeated rows included.  A null text counts as
    empty: no bytes, no tokens.  Special strings inside a text count as one
    token each, as the tokenizer treats them by default.  Other columns are
    not read.
    """
    table = load_merge_table(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(table)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in texts_of(batch.column(1)):
                n_bytes.append(len(text.encode("utf-8", "surrogatepass")))
                n_tokens.append(counts.of_text(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array([n > limit for n in n_tokens], pa.bool_())],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    schema = mapped_schema(docs, [id_col], "n_bytes long, n_tokens long, over_limit boolean")
    return docs.select(id_col, text_col).mapInArrow(count, schema)
