"""Plain, slow versions of the corpus operators, and a table of odd documents to compare them on."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
from xxhash import xxh64_intdigest

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def exact_groups(rows):
    """doc_id -> (keep_id, group_size, kept, digest)"""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    out = {}
    for text, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            out[doc_id] = (keep, len(members), doc_id == keep, hashlib.sha256(text.encode()).hexdigest())
    return out


def simhash(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] if len(words) >= size else [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(prints, distance=2):
    """doc_id -> smallest doc_id reachable over links of at most ``distance`` bits."""
    ids, values = zip(*sorted(prints.items()))
    values = np.array(values, np.uint64)
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ values[i]) <= distance) + i + 1:
            a, b = sorted((find(i), find(int(j))))
            root[b] = a
    return {doc_id: ids[find(i)] for i, doc_id in enumerate(ids)}


def contamination(docs, items, size=10):
    """doc_id -> (n_words, n_hit, items_sha256)"""
    windows = {}
    for item_id, text in items:
        words = LETTERS.findall(ascii_lower(text or ""))
        for i in range(max(1, len(words) - size + 1)) if words else ():
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item_id))
    lengths = sorted({len(w) for w in windows})
    out = {}
    for doc_id, text in docs:
        words, hit, found = LETTERS.findall(ascii_lower(text or "")), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        out[doc_id] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest())
    return out


def token_stream(docs, tokenizer, end_id=0):
    """doc_id -> (start, n_tokens, crc32)"""
    out, start = {}, 0
    for doc_id, text in sorted(docs):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        out[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return out


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text):
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def without_repeats(rows, length):
    """(id, (bytes left, removed spans)) of every row"""
    texts = [(i, (t or "").encode()) for i, t in rows]
    counts = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for k in range(len(text) - length + 1):
            if counts[text[k : k + length]] > 1:
                gone[k + 1 : k + length + 1] = True
        borders = np.flatnonzero(np.diff(gone)).tolist()
        out.append((i, (bytes(b for b, g in zip(text, gone[1:]) if not g), tuple(zip(borders[::2], borders[1::2])))))
    return out


def fill_in_middle(doc_id, text):
    """(tokens, form, output)"""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    drawn = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", text
    if h[3] % 100 < 20:
        return len(tokens), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def cheapest_edits(symbols):
    """(cost, edits) over all ways to edit turns into (s?(ua)+)?"""
    follows = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    def best(i, last, inserted):
        found = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        steps = [("I", 3, role, i, inserted + 1) for role in "ua" if inserted < 3]
        if i < len(symbols):
            steps.append(("D", 4, last, i + 1, 0))
            if (own := symbols[i]) != "x":
                cut_off = 3 * own.isupper()
                steps += [("K", cut_off, own.lower(), i + 1, 0)] + [("R", 3 + cut_off, role, i + 1, 0) for role in "ua"]
        for edit, cost, role, after, n in steps:
            if edit == "D" or (last, role) in follows:
                rest = solve(after, role, n)
                if rest:
                    found.append((cost + rest[0], edit + rest[1]))
        return min(found, default=None)

    solve = cache(best)
    return solve(0, "", 0)


PASSAGE = "one two three four five six seven eight nine ten eleven twelve"

# Made up for the tests.
ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a b c",
    "a  b\tc ",
    "ABC",
    "abc",
    "... --- !!! 123",
    "x" * 30_000,
    "word " * 20_000,
    "ein Straßenname, der Größe hat und mehr Platz",
    "É é İ K ΑΣ 漢字 🎉 é",
    "<|endoftext|> text <|startoftext|>it's we'll\n\n  two  spaces \x1c\x85",
    f"Intro. {PASSAGE.title()}! And then {PASSAGE}.",
    PASSAGE.upper(),
    "four, five; six (seven) eight nine ten eleven twelve thirteen",
    "short item",
    "this is a short item indeed, short-item",
    "a b c",
    "\x00 zero byte",
]
ODD_ITEMS = [(1, PASSAGE), (2, "Short item"), (10, f"start {PASSAGE} end"), (11, None), (12, "..."), (13, "Short item"), (14, "ae ae ae ae")]
