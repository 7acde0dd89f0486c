"""Personal data in texts: fixed patterns, and a linear-chain CRF for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers with a country code.  The CRF reads the shapes of words (``000-0000``)
and adds ``contact`` (phone numbers in other forms) and ``identity`` (personal
numbers).  It is trained from a small labelled table.  All words of a batch
are scored at once in NumPy; those that can be more than plain text are decoded
by Viterbi.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from questline.llm.bpe import texts_of
from questline.llm.frames import mapped_schema

PATTERN_KINDS = ["email", "ip", "card", "phone"]
ADDED_KINDS = ["contact", "identity"]
TAGS = ["O"] + [f"{place}-{kind}" for kind in ADDED_KINDS for place in "BI"]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can't start inside a run of digits, which keeps the search linear in long runs.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANY = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
# Words scored at once.
BLOCK_WORDS = 1 << 17
EDGES = ".,;:!?\"'"

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start."""
    if not ANY.search(text):
        return []
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


@lru_cache(1 << 12)
def shape(word: str) -> str:
    """Digits as 0, letters as one x or X per run, other signs as they are; of over 24 signs the first and last 12."""
    if word.isalpha() and word.islower():
        return "x"
    signs = re.sub(r"X+", "X", re.sub(r"x+", "x", re.sub(r"[^\W\d_]", lambda m: "X" if m[0].isupper() else "x", re.sub("[0-9]", "0", word))))
    return signs if len(signs) <= 24 else signs[:12] + signs[-12:]


def word_features(before: str, word: str, after: str) -> list[str]:
    own, left, right = shape(word), shape(before), shape(after)
    digits = sum(c == "0" for c in own)
    return [f"w {own}", f"l {left} {own}", f"r {own} {right}", f"n {digits}", f"b {before.lower().strip(EDGES)}"]


@dataclass
class ChainModel:
    """Weights of features by tag, of tag pairs, and of tags at either end.  Feature 0 is any unseen one."""

    index: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def scores(self, features: list[list[str]]) -> np.ndarray:
        return self.emit[[[self.index.get(f, 0) for f in word] for word in features]].sum(1)

    def decode(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """Best tags of each chain of word scores; the words around a chain are known to be O."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(chains)
        order = sorted(range(len(chains)), key=lambda i: len(chains[i]))
        while order:
            # Chains of like length together, so that little is padding.
            shortest = len(chains[order[0]])
            own = [i for i in order[:4096] if len(chains[i]) <= shortest + shortest // 4]
            order = order[len(own):]
            longest = len(chains[own[-1]])
            scores = np.full((len(own), longest, len(TAGS)), -1e9)
            scores[:, :, 0] = 0  # padding is O
            for row, i in enumerate(own):
                scores[row, : len(chains[i])] = chains[i]
            best, back = self.move[0] + scores[:, 0], []
            for t in range(1, longest):
                paths = best[:, :, None] + self.move
                back.append(paths.argmax(1))
                best = paths.max(1) + scores[:, t]
            tags = [(best + self.move[:, 0]).argmax(1)]
            for pointers in reversed(back):
                tags.append(pointers[np.arange(len(own)), tags[-1]])
            for row, path in zip(own, np.stack(tags[::-1], 1)):
                out[row] = path[: len(chains[row])]
        return out


def train(labelled: DataFrame, passes: int = 300, rate: float = 0.5, penalty: float = 0.01) -> ChainModel:
    """Fit the CRF by gradient ascent on ``labelled``: ``words`` and their ``tags``, a few hundred short rows."""
    rows = [(r["words"], r["tags"]) for r in labelled.select("words", "tags").collect() if r["words"]]
    features = [[word_features(*_around(words, i)) for i in range(len(words))] for words, _ in rows]
    index = {f: i for i, f in enumerate(sorted({f for row in features for word in row for f in word}), 1)}
    n, longest = len(TAGS), max((len(w) for w, _ in rows), default=0)
    model = ChainModel(index, np.zeros((len(index) + 1, n)), np.zeros((n, n)))
    if not rows:
        model.emit[0, 0] = 1
        return model
    ids = np.zeros((len(rows), longest, 5), int)
    gold = np.zeros((len(rows), longest), int)
    real = np.zeros((len(rows), longest), bool)
    for i, ((words, tags), row) in enumerate(zip(rows, features)):
        ids[i, : len(words)] = [[index[f] for f in word] for word in row]
        gold[i, : len(words)] = [TAGS.index(t) for t in tags]
        real[i, : len(words)] = True
    one_hot = np.eye(n)[gold]
    seen_moves = np.einsum("bti,btj->ij", one_hot[:, :-1], one_hot[:, 1:]) + np.outer(np.eye(n)[0], one_hot[:, 0].sum(0))
    sums = [np.full(model.emit.shape, 1e-6), np.full(model.move.shape, 1e-6)]
    for _ in range(passes):
        scores = model.emit[ids].sum(2)
        scores = np.where(real[..., None], scores, np.where(np.arange(n) == 0, 0, -1e9))
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = model.move[0] + scores[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + model.move, axis=1) + scores[:, t]
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.logaddexp.reduce(model.move + (scores[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        likely = np.exp(ahead + behind - total)
        moves = np.exp(ahead[:, :-1, :, None] + model.move + (scores[:, 1:] + behind[:, 1:])[:, :, None] - total[..., None]).sum((0, 1))
        emit = np.zeros_like(model.emit)
        np.add.at(emit, ids[real], (one_hot - likely)[real][:, None])
        for weights, slope, squares in (
            (model.emit, emit, sums[0]), (model.move, seen_moves - moves - np.outer(np.eye(n)[0], likely[:, 0].sum(0)), sums[1])
        ):
            slope = slope - penalty * weights
            squares += slope**2
            weights += rate * slope / np.sqrt(squares)
    model.emit[0] = 0
    return model


def _around(words: list[str], i: int) -> tuple[str, str, str]:
    return words[i - 1] if i else "", words[i], words[i + 1] if i + 1 < len(words) else ""


class WordNumbers(dict):
    """Numbers the words met, and keeps what their scores need: features of the word itself, and its shape's number.

    Shapes that stand in no trained pair share number 0.
    """

    def __init__(self, model: ChainModel):
        self.model = model
        pairs = [(f[0], *f[2:].split(" "), i) for f, i in model.index.items() if f[0] in "lr"]
        self.shapes = {s: i for i, s in enumerate(sorted({s for _, a, b, _ in pairs for s in (a, b)}), 1)}
        self.pairs = {kind: np.zeros((len(self.shapes) + 1,) * 2, np.int32) for kind in "lr"}
        for kind, a, b, i in pairs:
            self.pairs[kind][self.shapes[a], self.shapes[b]] = i
        self.rows = array("q")

    def __missing__(self, word: str) -> int:
        own, _, _, digits, before = word_features(word, word, "")
        get = self.model.index.get
        self.rows.extend((get(own, 0), get(digits, 0), get(before, 0), self.shapes.get(own[2:], 0)))
        self[word] = number = len(self.rows) // 4 - 1
        return number

    def scores(self, words: list[str]) -> np.ndarray:
        """Scores of all words but the first and the last, which are only neighbours."""
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        own, digits, before, shapes = np.array(self.rows).reshape(-1, 4)[numbers].T
        left, right, emit = self.pairs["l"][shapes[:-2], shapes[1:-1]], self.pairs["r"][shapes[1:-1], shapes[2:]], self.model.emit
        return emit[own[1:-1]] + emit[digits[1:-1]] + emit[before[:-2]] + emit[left] + emit[right]


def undecided(scores: np.ndarray, move: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Which ``real`` words may have another tag than O on the best path; all others are O for certain.

    A run of tagged words is on the best path only if it gains over O
    throughout.  So a word can be tagged only if some run that holds it has a
    positive sum of the most that each word, and each move, can gain.
    """
    inner = move[1:, 1:].max() - move[0, 0]
    ends = move[0, 1:].max() + move[1:, 0].max() - 2 * move[0, 0]
    most = np.where(real, (scores[:, 1:] - scores[:, :1]).max(1) + inner, -1e5)
    sums = np.concatenate([[0], np.cumsum(most)])
    best = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(sums[:-1])
    return real & (best + ends - inner >= -1e-3)


def added_spans(texts: list[str], known: list[list[Span]], model: ChainModel) -> list[list[Span]]:
    """Spans that the CRF finds in each text and that touch no ``known`` one."""
    found: list[list[Span]] = [[] for _ in texts]
    numbers, low = WordNumbers(model), 0
    while low < len(texts):
        words, starts, high = [""], [], low
        while high < len(texts) and len(words) < BLOCK_WORDS:
            starts.append(len(words) - 1)
            words += texts[high].split()
            words.append("")  # nothing stands before or after a text
            high += 1
        words.append("")
        scores = numbers.scores(words)
        at = np.flatnonzero(undecided(scores, model.move, np.fromiter(map(bool, words[1:-1]), bool, len(words) - 2)))
        chains = np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else []
        tagged: dict[int, list[tuple[int, str]]] = {}
        for chain, tags in zip(chains, model.decode([scores[c] for c in chains])):
            if tags.any():
                i = int(np.searchsorted(starts, chain[0], "right")) - 1
                tagged.setdefault(i, []).extend((int(w) - starts[i], TAGS[t]) for w, t in zip(chain, tags) if t)
        for i, tags in tagged.items():
            found[low + i] = _joined([m.span() for m in WORD.finditer(texts[low + i])], tags)
        low = high
    return [_trimmed(text, spans, taken) for text, spans, taken in zip(texts, found, known)]


def _joined(places: list[tuple[int, int]], tags: list[tuple[int, str]]) -> list:
    """Spans of the tagged words, given as word number and tag in order."""
    spans: list[list] = []
    last = -2
    for word, tag in tags:
        start, end = places[word]
        if tag[0] == "I" and last == word - 1 and spans[-1][0] == tag[2:]:
            spans[-1][2] = end
        else:
            spans.append([tag[2:], start, end])
        last = word
    return spans


def _trimmed(text: str, spans: list, taken: list[Span]) -> list[Span]:
    out, taken, k = [], sorted((s, e) for _, s, e in taken), 0
    for kind, start, end in spans:
        inner = text[start:end]
        start += len(inner) - len(inner.lstrip(EDGES))
        end -= len(inner) - len(inner.rstrip(EDGES))
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if start < end and not (k < len(taken) and taken[k][0] < end):
            out.append((kind, start, end))
    return out


def find_personal_data(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text, one row per input row.

    Returns ``id_col``; the number of pattern spans by kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``); ``base_sha256``, a digest of those
    spans; and ``spans``, with what the CRF added: ``kind:start:end`` in code
    points, by kind, then start.  Null texts count as empty and have none.
    """
    kinds = PATTERN_KINDS + ADDED_KINDS
    counts = [f"n_{kind}" for kind in PATTERN_KINDS]
    schema = mapped_schema(docs, [id_col], ", ".join(f"{c} long" for c in counts) + ", base_sha256 string, spans string")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            base = [pattern_spans(t) for t in texts]
            rows = []
            for known, more in zip(base, added_spans(texts, base, model)):
                listed = ",".join(f"{k}:{s}:{e}" for k, s, e in known)
                more = ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(more, key=lambda x: (kinds.index(x[0]), x[1])))
                rows.append(
                    [*(sum(k == kind for k, _, _ in known) for kind in PATTERN_KINDS), hashlib.sha256(listed.encode()).hexdigest(), ",".join(filter(None, (listed, more)))]
                )
            types = [pa.int64()] * len(counts) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(find, schema)
