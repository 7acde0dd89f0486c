"""Language identification by prediction by partial matching (PPM).

For each language, byte contexts of up to three bytes hold how often each next
byte followed.  The code length of a text is what an arithmetic coder with
these frozen counts would spend: a byte unseen in a context costs an escape
and is looked up in the next shorter one.  The language with the shortest code
wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questline.llm.bpe import texts_of
from questline.llm.frames import mapped_schema

ORDER = 3
# Texts per language from which the counts are taken.
TRAINING_TEXTS = 1000
# So many times the wanted texts are ranked to pick them; the surplus makes up for empty texts.
RANKED_SHARE = 4
UNKNOWN = "und"
# Bytes scored at once, and texts turned into Python objects at once.
BLOCK = 1 << 19
SLICE = 512


@dataclass
class LanguageModel:
    """``code``: symbol of each byte (0 stands before a text, 1 for bytes unseen in training); ``node``: the longest
    known context for the last three symbols; ``cost``: bits by context, next symbol and language."""

    languages: list[str]
    code: np.ndarray
    node: np.ndarray
    cost: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text under each language."""
        size = self.cost.shape[1]
        flat = self.cost.reshape(-1, len(self.languages))
        symbols = self.code[np.frombuffer(b"".join(texts), np.uint8)]
        ends = np.cumsum([len(t) for t in texts])
        starts = ends - [len(t) for t in texts]
        total = np.zeros((len(texts), len(self.languages)))
        for low in range(0, len(symbols), BLOCK):
            high = min(len(symbols), low + BLOCK)
            context = np.zeros(high - low, np.int32)
            inside = starts[(starts >= low - ORDER) & (starts < high)]
            for back in range(ORDER, 0, -1):
                before = np.zeros(high - low, np.int32)
                skip = max(0, back - low)
                before[skip:] = symbols[low + skip - back : high - back]
                for k in range(back):  # positions whose context reaches back over the start of their text
                    at = inside + k - low
                    before[at[(at >= 0) & (at < high - low)]] = 0
                context = context * size + before
            bits = flat[self.node[context] * size + symbols[low:high]]
            first = int(np.searchsorted(ends, low, "right"))
            last = int(np.searchsorted(starts, high, "left"))
            here = np.arange(first, last)
            here = here[ends[here] > starts[here]]
            total[here] += np.add.reduceat(bits, np.maximum(starts[here], low) - low, axis=0, dtype=np.float64)
        return total


def _grams(texts: list[bytes]) -> np.ndarray:
    """Each byte with the three before it (0 before the text), packed; bytes count from 1."""
    packed = []
    for text in texts:
        padded = np.concatenate([np.zeros(ORDER, np.int64), np.frombuffer(text, np.uint8).astype(np.int64) + 1])
        gram = np.zeros(len(text), np.int64)
        for k in range(ORDER + 1):
            gram = gram << 9 | padded[k : k + len(text)]
        packed.append(gram)
    return np.concatenate(packed) if packed else np.zeros(0, np.int64)


def count_contexts(labelled: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``lang``, ``gram``, ``n``: how often each byte followed the three before it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), texts_of(batch.column(1))
            for lang in sorted(set(langs)):
                grams, n = np.unique(_grams([t.encode("utf-8", "surrogatepass") for own, t in zip(langs, texts) if own == lang]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"])

    partial = labelled.select(F.col(lang_col).alias("lang"), text_col).mapInArrow(count, "lang string, gram long, n long")
    return partial.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def training_sample(labelled: DataFrame, per_language: int, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """At most ``per_language`` texts of each language, picked by a hash of the id.

    Only rows whose hash is low for the size of their language are ranked,
    so that a language's ranking stays small however many texts it has.
    """
    named = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.length(text_col).alias("length")).filter("lang IS NOT NULL")
    sizes = named.groupBy("lang").agg(F.count("*").alias("size"))  # one row per language, like the model's columns
    low = (F.xxhash64("id") / 2.0**64 + 0.5) * F.col("size") <= RANKED_SHARE * per_language
    ranked = named.filter("id IS NOT NULL AND length > 0").join(F.broadcast(sizes), "lang").filter(low)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = ranked.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language).select(F.col("id").alias(id_col))
    return labelled.join(F.broadcast(chosen.distinct()), id_col, "left_semi").filter(F.col(lang_col).isNotNull())


def fit(labelled: DataFrame, per_language: int = TRAINING_TEXTS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn a model from ``labelled``; None when it has no labelled text."""
    counted = count_contexts(training_sample(labelled, per_language, id_col, text_col, lang_col), text_col, lang_col).toPandas()
    if counted.empty:
        return None
    languages = sorted(counted["lang"].unique())
    grams, n = counted["gram"].to_numpy(), counted["n"].to_numpy().astype(float)
    lang = np.searchsorted(languages, counted["lang"].to_numpy().astype(str))
    columns = [grams >> 9 * (ORDER - k) & 511 for k in range(ORDER + 1)]
    used = np.unique(columns[-1])
    code = np.ones(257, np.int64)
    code[0], code[used] = 0, np.arange(2, len(used) + 2)
    size = len(used) + 2
    columns = [code[c] for c in columns]

    n_lang = len(languages)
    cost = np.full((1, size, n_lang), np.log2(size))  # nothing known: all symbols alike
    node, nodes, context = np.zeros(1, np.int64), [cost], np.zeros(len(grams), np.int64)
    offset, node_of_shorter = 1, np.zeros(1, np.int64)
    every_cost = cost
    for order in range(ORDER + 1):
        # Contexts of this order, each known in at least one language.
        if order:
            context = context + columns[ORDER - order] * size ** (order - 1)
        seen, row = np.unique(context, return_inverse=True)
        follows = np.zeros((len(seen), size, n_lang))
        np.add.at(follows, (row, columns[-1], lang), n)
        total, kinds = follows.sum(1, keepdims=True), (follows > 0).sum(1, keepdims=True)
        shorter = every_cost[node_of_shorter[seen % max(1, size ** (order - 1))] if order else np.zeros(len(seen), int)]
        with np.errstate(divide="ignore", invalid="ignore"):
            coded = np.where(follows > 0, -np.log2(follows / (total + kinds)), np.log2((total + kinds) / kinds) + shorter)
        level = np.where(total > 0, coded, shorter)
        longer = np.arange(size**order)
        node = node_of_shorter[longer % max(1, size ** (order - 1))] if order else np.zeros(1, np.int64)
        node = node.copy()
        node[seen] = offset + np.arange(len(seen))
        every_cost = np.concatenate([every_cost, level])
        offset += len(seen)
        node_of_shorter = node
    return LanguageModel(languages, code[1:].astype(np.int16), node.astype(np.int32), every_cost.astype(np.float32))


def identify(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text", lang_pred: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """The columns ``lang_pred`` and ``score`` of every text, after all other columns of ``docs``.

    ``score`` is the share of the best language if all were equally likely
    beforehand.  A null text, or one without a letter, is ``und`` with score
    0; so is every text without a model.  Ties go to the first language by
    name.  One row per input row.
    """
    kept = [c for c in docs.columns if c not in (lang_pred, score)]
    schema = mapped_schema(docs, kept, f"`{lang_pred}` string, `{score}` double")
    at = kept.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, SLICE) for whole in batches for i in range(0, len(whole), SLICE)):
            texts = texts_of(batch.column(at))
            named = [i for i, t in enumerate(texts) if model is not None and any(map(str.isalpha, t))]
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if named:
                bits = model.code_lengths([texts[i].encode("utf-8", "surrogatepass") for i in named])
                best = bits.argmin(1)
                scores[named] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                for i, k in zip(named, best.tolist()):
                    langs[i] = model.languages[k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores)], names=schema.names)

    return docs.select(*kept).mapInArrow(predict, schema)
