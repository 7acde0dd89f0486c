"""Byte-pair vocabularies: the merge table, text splitting, and exact merging of one word.

A vocabulary is read from a tokenizer file (JSON with ``model.vocab`` and
``model.merges``).  The table is plain dictionaries and arrays, so it travels
to the executors inside the task's closure.
"""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

# Symbols are numbered below 2**20, so a pair of them packs into one integer.
SHIFT = 20
LOW = (1 << SHIFT) - 1

# Contractions, then runs of letters, digits and other signs with one leading space, then white space.
SPACED_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same without white space, and with digits one by one.
BARE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"


def byte_alphabet() -> str:
    """The character that stands for each byte: printable Latin-1 signs for themselves, 256 and up for the rest."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(others)) for b in range(0x100))


# White space by its Unicode property; Python's own \\s also takes in four control characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Text cut only at white space.  No word of the patterns above crosses these cuts, and pieces repeat,
# so a task splits and merges each distinct piece once.
SPACED_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
BARE_PIECES = re.compile(f"[^{_SPACE}]+")


@dataclass
class MergeTable:
    """``symbols``: id of each token text; ``merges``: packed pair -> rank; ``made``: id of the merged token by rank."""

    symbols: dict[str, int]
    merges: dict[int, int]
    made: list[int]
    specials: dict[str, int]
    suffix: str = ""
    alphabet: str = field(default_factory=byte_alphabet)

    @cached_property
    def special_pattern(self) -> re.Pattern | None:
        longest_first = sorted(self.specials, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None

    def split_specials(self, text: str) -> list[str]:
        """Ordinary stretches at even positions, special strings at odd ones."""
        return self.special_pattern.split(text) if self.special_pattern else [text]

    def spelled(self, word: str) -> str:
        """The word with one character for each of its UTF-8 bytes."""
        return word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.alphabet)

    def initial_symbols(self, spelling: str) -> list[int]:
        ids = [self.symbols[c] for c in spelling]
        if self.suffix and spelling:
            ids[-1] = self.symbols[spelling[-1] + self.suffix]
        return ids


def load_merge_table(path: str) -> MergeTable:
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    vocab = model["vocab"]
    merges, made = {}, []
    for rank, pair in enumerate(model["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges.setdefault(vocab[left] << SHIFT | vocab[right], rank)
        made.append(vocab[left + right])
    specials = {t["content"]: t["id"] for t in content["added_tokens"]}
    return MergeTable(vocab, merges, made, specials, model.get("end_of_word_suffix") or "")


def merge_word(symbols: list[int], merges: dict[int, int], made: list[int]) -> int:
    """Merge ``symbols`` in place, lowest rank first and leftmost among equals; return the number of merges.

    A heap holds the adjacent pairs by rank and position, and two arrays link
    each live symbol with its neighbours, so a word of n bytes takes
    O(n log n).  Swallowed symbols are left behind as -1.
    """
    n, rank_of = len(symbols), merges.get
    ranks = [rank_of(a << SHIFT | b, -1) for a, b in zip(symbols, symbols[1:])]
    bits = n.bit_length()
    heap = [rank << bits | i for i, rank in enumerate(ranks) if rank >= 0]
    if not heap:
        return 0
    heapq.heapify(heap)
    ranks.append(-1)
    following = list(range(1, n + 1))
    previous = list(range(-1, n - 1))
    position, merged = (1 << bits) - 1, 0
    while heap:
        entry = heapq.heappop(heap)
        i, rank = entry & position, entry >> bits
        if ranks[i] != rank:
            continue  # an older pair stood here when this entry was made
        j = following[i]
        token = symbols[i] = made[rank]
        symbols[j] = ranks[j] = ranks[i] = -1
        merged += 1
        k = following[i] = following[j]
        if k < n:
            previous[k] = i
            rank = ranks[i] = rank_of(token << SHIFT | symbols[k], -1)
            if rank >= 0:
                heapq.heappush(heap, rank << bits | i)
        h = previous[i]
        if h >= 0:
            rank = ranks[h] = rank_of(symbols[h] << SHIFT | token, -1)
            if rank >= 0:
                heapq.heappush(heap, rank << bits | h)
    return merged


def is_one_word(piece: str) -> bool:
    """Whether a piece is plain letters after its space, which the word patterns never cut; false may mean either."""
    return piece.isascii() and piece.lstrip(" ").isalpha()


def texts_of(column) -> list[str]:
    """The texts of an Arrow column, with nulls as empty texts."""
    return [t or "" for t in column.to_pylist()]


def packed_ids(ids) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, dtype="<u4").tobytes()
