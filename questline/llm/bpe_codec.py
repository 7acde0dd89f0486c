"""BPE encoding and decoding with a word-end vocabulary, by speculation and verification.

For every distinct word, greedy longest match proposes tokens.  A proposal is
the vocabulary's own encoding exactly when every adjacent pair of its tokens
is: merging could then never have crossed the border between them.  One NumPy
pass tests all pairs of a batch, and only words with a failing pair are
merged step by step.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from questline.llm.bpe import BARE_PIECES, BARE_WORDS, LOW, SHIFT, MergeTable, is_one_word, load_merge_table, merge_word, packed_ids, texts_of
from questline.llm.frames import mapped_schema

# Distinct pieces whose tokens a task remembers; beyond it, the memory starts afresh.
MEMO_PIECES = 450_000
NEVER = 1 << 30  # above every rank
# Longer words are merged with a heap, one by one: merging side by side takes a pass over the word for each merge.
LONG_WORD = 64


@dataclass
class PairRules:
    """How each token came about: rank of its merge (-1: a single symbol) and its two parts."""

    keys: np.ndarray
    ranks: np.ndarray
    born: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, table: MergeTable) -> PairRules:
        packed = np.array(sorted(table.merges.items()), dtype=np.int64).reshape(-1, 2)
        keys, ranks = packed[:, 0], packed[:, 1]
        made = np.array(table.made, np.int64)[ranks]
        size = max(table.symbols.values(), default=0) + 1
        born, left, right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        born[made], left[made], right[made] = ranks, keys >> SHIFT, keys & LOW
        return cls(keys, ranks, born, left, right)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(a), NEVER)
        key = a << SHIFT | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves tokens ``a`` and ``b`` apart when they stand side by side.

        Walks back in time from the finished tokens, undoing the younger of
        the two border tokens each time.  At every moment the pair then at
        the border must not merge before the next step of either side; among
        equal ranks the leftmost pair merges first.
        """
        good = np.ones(len(a), bool)
        rows = np.arange(len(a))
        limit = np.full(len(a), NEVER) if limit is None else limit
        crossing_first = np.zeros(len(a), bool)
        while len(rows):
            rank = self.rank(a, b)
            clash = (rank < limit) | (crossing_first & (rank == limit) & (rank != NEVER))
            good[rows[clash]] = False
            born_a, born_b = self.born[a], self.born[b]
            go_on = ~clash & (np.maximum(born_a, born_b) >= 0)
            rows, a, b, born_a, born_b = rows[go_on], a[go_on], b[go_on], born_a[go_on], born_b[go_on]
            crossing_first = born_b >= born_a
            limit = np.maximum(born_a, born_b)
            a, b = np.where(crossing_first, a, self.right[a]), np.where(crossing_first, self.left[b], b)
        return good


def stand_ins(signs: str) -> dict[int, str]:
    """Signs that the tokenizers library classes otherwise than ``regex`` does, each with a sign of the library's class.

    The library's table of letters and numbers is older, so recent letters are none to it.
    """
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    kinds = r"\p{L}", r"\p{N}"
    letters, numbers = ({s for s, _ in Split(Regex(k), "removed", invert=True).pre_tokenize_str(signs)} for k in kinds)
    own_letters, own_numbers = (set(regex.findall(k, signs)) for k in kinds)
    differing = (letters ^ own_letters) | (numbers ^ own_numbers)
    return {ord(s): "a" if s in letters else "1" if s in numbers else "!" for s in differing}


class Codec:
    """Encodes words with a merge table; remembers the ids and token texts of each piece between white space."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.rules = rules = PairRules.of(table)
        self.word = regex.compile(BARE_WORDS)
        self.signs, self.stand_ins = set(map(chr, range(128))), {}  # signs whose class is known, and those to be read as others
        self.token_of = {i: t for t, i in table.symbols.items()} | {i: t for t, i in table.specials.items()}
        self.packed = {i: packed_ids([i]) for i in self.token_of}
        made = np.flatnonzero(rules.born >= 0)
        made = made[np.argsort(rules.born[made])]
        # A token may be proposed when merging its own text leads back to it.
        sound = rules.born < 0
        whole = rules.compatible(rules.left[made], rules.right[made], rules.born[made])
        for token, left, right, ok in zip(made.tolist(), rules.left[made].tolist(), rules.right[made].tolist(), whole.tolist()):
            sound[token] = ok and sound[left] and sound[right]
        # Merges that share a result leave its history open, so that result is never proposed.
        results, times = np.unique([table.made[rank] for rank in table.merges.values()], return_counts=True)
        sound[results[times > 1].astype(np.int64)] = False
        self.made = np.array(table.made, np.int64)
        base = {c + end for c in table.alphabet for end in ("", table.suffix)}
        self.proposed = {t: i for t, i in table.symbols.items() if sound[i] and (rules.born[i] >= 0 or t in base)}
        suffix = table.suffix
        self.last = {t.removesuffix(suffix): i for t, i in self.proposed.items() if t.endswith(suffix)}
        # Length of the longest token by its first three signs.
        self.reach: dict[str, int] = {}
        for token in self.proposed:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        self.longest = max(map(len, self.last))
        self.held_back = 1 if table.suffix else 0  # the last sign is left for the token with the word-end mark
        self.words: dict[str, tuple[bytes, str]] = {}
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}

    def propose(self, spelling: str) -> list[int]:
        """Longest known token first, from the left; the last token must carry the word-end mark."""
        known, last, reach, n, i, tokens = self.proposed, self.last, self.reach, len(spelling), 0, []
        while i < n:
            if n - i <= self.longest and (token := last.get(spelling[i:])) is not None:
                tokens.append(token)
                break
            end = min(n - self.held_back, i + reach.get(spelling[i : i + 3], 2))
            while (token := known.get(spelling[i:end])) is None:  # single signs are always known
                end -= 1
            tokens.append(token)
            i = end
        return tokens

    def encode_words(self, words: list[str]) -> list[list[int]]:
        if not words:
            return []
        spellings = [self.table.spelled(w) for w in words]
        proposals = [self.propose(s) for s in spellings]
        lengths = np.fromiter(map(len, proposals), np.int64, len(proposals))
        flat = np.fromiter((t for p in proposals for t in p), np.int64, int(lengths.sum()))
        word = np.repeat(np.arange(len(words)), lengths)
        inside = word[1:] == word[:-1]
        pairs, back = np.unique(flat[:-1][inside] << SHIFT | flat[1:][inside], return_inverse=True)
        good = self.rules.compatible(pairs >> SHIFT, pairs & LOW)[back]
        failing = np.unique(word[1:][inside][~good]).tolist()
        for i, tokens in zip(failing, self.merge([self.table.initial_symbols(spellings[i]) for i in failing])):
            proposals[i] = tokens
        return proposals

    def merge(self, words: list[list[int]]) -> list[list[int]]:
        """Merge the symbols of every word exactly."""
        merged: list[list[int]] = [[]] * len(words)
        short = [i for i, symbols in enumerate(words) if len(symbols) <= LONG_WORD]
        for i, tokens in zip(short, self.merge_side_by_side([words[i] for i in short])):
            merged[i] = tokens
        for i, symbols in enumerate(words):
            if len(symbols) > LONG_WORD:
                merge_word(symbols, self.table.merges, self.table.made)
                merged[i] = [s for s in symbols if s >= 0]
        return merged

    def merge_side_by_side(self, words: list[list[int]]) -> list[list[int]]:
        """In each pass every word merges its pair of lowest rank, the leftmost among equals, until none has any."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.fromiter((s for w in words for s in w), np.int64, int(lengths.sum()))
        word = np.repeat(np.arange(len(words)), lengths)

        def ranks_at(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(symbols) - 1)
            return np.where((word[after] == word[at]) & (after > at), self.rules.rank(symbols[at], symbols[after]), NEVER)

        rank, finished = ranks_at(np.arange(len(symbols))), []
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), first)
            goes_on = best >> 32 < NEVER
            keep = np.repeat(goes_on, np.diff(first, append=len(word)))
            finished.append((word[~keep], symbols[~keep]))
            at = best[goes_on] & 0xFFFFFFFF
            symbols[at] = self.made[rank[at]]
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            for changed in (at, at[at > 0] - 1):
                rank[changed] = ranks_at(changed)
        word, symbols = (np.concatenate(parts) for parts in zip(*finished))
        tokens = symbols[np.argsort(word, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [tokens[low:high] for low, high in zip([0, *ends], ends)]

    def split(self, piece: str) -> list[str]:
        """Words of a piece, with the borders that the library sets."""
        if not self.stand_ins:
            return self.word.findall(piece)
        return [piece[m.start() : m.end()] for m in self.word.finditer(piece.translate(self.stand_ins))]

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode the normalised pieces not seen before, all together."""
        known, packed, name = self.words, self.packed, self.token_of
        new = [p for p in pieces if p not in self.ids]
        if unseen := set("".join(new)) - self.signs:
            self.signs |= unseen
            self.stand_ins |= stand_ins("".join(unseen))
        split = [[p] if is_one_word(p) else self.split(p) for p in new]
        words = list({w for ws in split for w in ws if w not in known})
        for word, tokens in zip(words, self.encode_words(words)):
            known[word] = b"".join([packed[t] for t in tokens]), " ".join([name[t] for t in tokens])
        for piece, ws in zip(new, split):
            if len(ws) == 1:
                self.ids[piece], self.texts[piece] = known[ws[0]]
            else:
                self.ids[piece] = b"".join([known[w][0] for w in ws])
                self.texts[piece] = " ".join([known[w][1] for w in ws])

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Ids (packed) and decoded text of each text."""
        if len(self.ids) > MEMO_PIECES:
            self.words.clear()
            self.ids.clear()
            self.texts.clear()
        cut = [[s if i % 2 else BARE_PIECES.findall(_normalised(s)) for i, s in enumerate(self.table.split_specials(t))] for t in texts]
        self.learn({p for stretches in cut for s in stretches[::2] for p in s})
        for stretches in cut:
            ids, names = [], []
            for i, stretch in enumerate(stretches):
                if i % 2:
                    ids.append(packed_ids([self.table.specials[stretch]]))
                    names.append(stretch)
                else:
                    ids += map(self.ids.__getitem__, stretch)
                    names += map(self.texts.__getitem__, stretch)
            yield b"".join(ids), " ".join(names)


def _normalised(text: str) -> str:
    """NFC, then lower case letter by letter: the Greek final sigma gets no form of its own."""
    text = unicodedata.normalize("NFC", text)
    return text.lower() if "Σ" not in text else "".join(map(str.lower, text))


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text they decode to: ``id_col``, ``ids`` (binary), ``decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Decoding joins the
    token texts with spaces, as this vocabulary has no decoder of its own.
    One row per input row, repeated rows included; a null text counts as
    empty and yields no ids and an empty text.  Other columns are not read.
    """
    return _mapped(docs, tokenizer_path, id_col, text_col, "ids binary, decoded string", lambda ids, text: (ids, text))


def encoding_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``encode_and_decode`` summed up per document, to compare two runs or to check a stored encoding.

    Returns ``id_col``, ``n_tokens``, and SHA-256 digests of the packed ids
    and of the decoded text.
    """

    def digests(ids: bytes, text: str):
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    return _mapped(docs, tokenizer_path, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _mapped(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, added: str, row) -> DataFrame:
    table = load_merge_table(tokenizer_path)
    schema = mapped_schema(docs, [id_col], added)
    types = {"binary": pa.large_binary(), "string": pa.large_string(), "bigint": pa.int64()}
    kinds = [types[f.dataType.simpleString()] for f in schema.fields[1:]]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(table)
        for batch in batches:
            # A slice at a time, so that only a few decoded texts are held at once.
            for part in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
                rows = [row(ids, text) for ids, text in codec.encode_batch(texts_of(part.column(1)))]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(encode, schema)
