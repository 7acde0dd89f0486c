"""Every corpus operator against a plain version of it, on odd rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from questline.llm import bpe_codec, components, conversation_repair, decontaminate, fill_middle, language_id, line_dedup, personal_data, secret_scan, sequence_files, simhash, stream_dedup, suffix_index, token_counts

from . import brute

DOCS = list(enumerate(brute.ODD_TEXTS))
SCHEMA = "doc_id long, text string, kept string, fingerprint int"


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents, with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None, 0) for i, t in DOCS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(docs, path).collect()}
    for i, text in DOCS:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 512)
    assert token_counts.token_counts(empty, path).count() == 0


def test_encoding_round_trip(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in bpe_codec.encode_and_decode(docs, path).collect()}
    digests = {r.doc_id: r for r in bpe_codec.encoding_digests(docs, path).collect()}
    for i, text in DOCS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False))
        assert digests[i].n_tokens == len(ids)
        assert digests[i].decoded_sha256 == hashlib.sha256(got[i][1].encode()).hexdigest()
    assert bpe_codec.encode_and_decode(empty, path).count() == 0


def test_recent_letters_are_split_as_by_the_library():
    path = tokenizer_path("word_bpe_49k.json")
    texts = ["ab\u0560cd \u0560\u0560 x", "caf\u00e9 ab\u0560,", "\u0558a 1\u05601", "\U0003134a\u4e00 ab"]
    codec = bpe_codec.Codec(bpe_codec.load_merge_table(path))
    found = [np.frombuffer(ids, "<u4").tolist() for text in texts for ids, _ in codec.encode_batch([text])]
    assert found == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_exact_duplicates(docs, empty):
    def decisions(**options):
        found = stream_dedup.exact_duplicates(docs.repartition(4), **options)
        return {r.id: (r.keep_id, r.group_size, r.kept) for r in found.select(F.col("doc.doc_id").alias("id"), "keep_id", "group_size", "kept").collect()}

    expected = {i: found[:3] for i, found in brute.exact_groups(DOCS).items()}
    assert decisions() == expected
    assert decisions(files_per_batch=1) == expected  # state carried over several batches
    assert decisions(digest=lambda text: F.length(text).cast("string")) == expected  # many texts share a digest
    assert stream_dedup.exact_duplicates(empty).count() == 0


def test_one_of_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(1, "same text")] * 5 + [(None, "same  text"), (None, None)], "doc_id long, text string")
    assert stream_dedup.without_duplicates(rows).count() == 2


def test_near_duplicates(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    prints = {i: brute.simhash(t) for i, t in DOCS}
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == brute.near_groups(prints)
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_of_crowded_fingerprints(spark, distance):
    """Hundreds of fingerprints around a few centres, where most share a key."""
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 4, dtype=np.uint64)
    values = {0, 2**64 - 1}
    for _ in range(400):
        flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 5)).astype(np.uint64))
        values.add(int(rng.choice(centres) ^ flips))
    signed = sorted(int(np.uint64(v).astype(np.int64)) for v in values)
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    numbered = {v: v & (2**64 - 1) for v in signed}
    assert {v: roots.get(v, v) for v in signed} == brute.near_groups(numbered, distance)


def test_contamination(spark, docs, empty):
    benchmark = spark.createDataFrame(brute.ODD_ITEMS, "item_id long, text string")
    found = decontaminate.contamination(docs, benchmark).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, hashlib.sha256(",".join(r["items"]).encode()).hexdigest()) for r in found}
    expected = brute.contamination(DOCS, brute.ODD_ITEMS)
    assert got == expected
    clean = {r.doc_id for r in decontaminate.without_contaminated(docs, benchmark).collect()}
    assert clean == {i for i, found in expected.items() if not found[1]}
    assert decontaminate.contamination(empty, benchmark).count() == 0
    assert not any(r.contaminated for r in decontaminate.contamination(docs, benchmark.limit(0)).collect())


def test_sequence_files(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    files = sequence_files.write_sequences(docs.repartition(3), path, length=64)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in sequence_files.read_documents(files, docs.schema["doc_id"]).collect()}
    assert got == brute.token_stream(DOCS, Tokenizer.from_file(path))
    none = sequence_files.write_sequences(empty, path)
    assert sequence_files.read_documents(none, docs.schema["doc_id"]).count() == 0


def test_language_is_told_on_held_out_texts(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language_id.identify(table, language_id.fit(table.filter(~held_out))).filter(held_out)
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(docs, empty):
    labelled = docs.filter("text IS NOT NULL").withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "xx").otherwise("yy"))
    model = language_id.fit(labelled)
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    for i, text in DOCS:
        assert (found[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= found[i].score <= 1
    assert language_id.fit(empty.withColumn("lang", F.lit("xx"))) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_unlabelled_corpus_keeps_its_texts(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identified(spark, unlabelled, "")
    assert kept.columns == unlabelled.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, text in DOCS if any(map(str.isalpha, text or ""))}


def test_repeated_lines(spark, empty):
    texts = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "b\nc\nd\nnew"), (4, "\n\n\n\n"), (5, "a\nb"), (6, None), (7, "r\nr\nr\nr\nr"), (8, "\n\n\n\n")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(table).collect()}
    assert found == {
        1: ("a\nb\nc\nd", 0), 2: ("x\ny", 4), 3: ("new", 3), 4: ("\n\n\n\n", 0), 5: ("a\nb", 0), 6: ("", 0), 7: ("r", 4), 8: ("\n\n\n\n", 0)
    }
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_repeated_long_lines(spark):
    line = " ".join(f"w{i}" for i in range(51))
    signs = "".join(chr(0x4E00 + i) for i in range(101))
    texts = [
        (1, line), (2, line), (3, f"above\n{line}\nbelow"), (4, f"own words {line}"), (5, f"{line[:-3]}other end\nlast"),
        (6, signs), (7, f"x\n{signs}"), (8, f"  {line}\t\n"),
    ]
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.without_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {
        1: (line, 1, 0), 2: ("", 1, 1), 3: ("above\nbelow", 3, 1), 4: (f"own words {line}", 1, 0), 5: (" w48 w49 other end\nlast", 2, 1),
        6: (signs, 1, 0), 7: ("x", 2, 1), 8: (f"  {line}\t\n", 2, 0),
    }


# Credentials and personal data below are made up for the test.


def test_secret_scan_drops_false_positives(spark):
    def rows(first, n):
        for i in range(first, first + n):
            value = hashlib.sha256(str(i).encode()).hexdigest()[:40]
            yield (i, f'set api token = "{value}" here', "src") if i % 2 else (i, f"see order-number-{i:08d}-shipped-today for more", "docs/page")

    schema = "doc_id long, text string, source string"
    labelled = secret_scan.findings(spark.createDataFrame(list(rows(0, 200)), schema)).withColumn("label", (F.col("doc_id") % 2).cast("int"))
    fresh = spark.createDataFrame([*rows(1000, 60), (5000, None, None), (5001, "", "x")], schema)
    found = secret_scan.scan(fresh, labelled).collect()
    assert {(r.doc_id, r.is_secret) for r in found} == {(i, bool(i % 2)) for i in range(1000, 1060)}
    assert all(r.is_secret for r in secret_scan.scan(fresh, labelled.limit(0)).collect())
    assert secret_scan.scan(fresh.limit(0), labelled).count() == 0


def test_every_secret_of_a_word_is_found(spark):
    key, token = "wJalr0UtnFEMI/K7MDENG+made1up", "0123456789abcdef0123"
    texts = [
        (1, f'x {{"aws_secret_access_key":"{key}","token":"{token}"}} y'), (2, f"https://made-up.example/a/long/path/without/digits?token={token}"),
        (3, f'a b c "{key}", d'),
    ]
    found = secret_scan.findings(spark.createDataFrame(texts, "doc_id long, text string").withColumn("source", F.lit("src"))).collect()
    assert {(r.doc_id, r.word_no, r.run_no, r.before, r.candidate, r.after) for r in found} == {
        (1, 1, 1, 'aws_secret_access_key":"', key, '","token":"'), (1, 1, 2, f'{key}","token":"', token, '"} y'),
        (2, 0, 1, "example/a/long/path/without/digits?", f"token={token}", " "), (3, 3, 0, 'b c "', key, '", d'),
    }


def test_personal_data(spark, docs):
    rows = [(["call", "555-010-1234", "now"], ["O", "B-contact", "O"]), (["call", "(555)", "010-9999"], ["O", "B-contact", "I-contact"]), (["version", "2.0", "of"], ["O", "O", "O"]), (["in", "1999", "at"], ["O", "O", "O"])] * 5
    model = personal_data.train(spark.createDataFrame(rows, "words array<string>, tags array<string>"))
    text = "é a.b@c.example.org, 10.0.0.1 or 4111 1111 1111 1111; +1 (555) 010-7777. call 555-010-4321, version 3.1"
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs.limit(1).select(F.lit(99).cast("long").alias("doc_id"), F.lit(text).alias("text")).unionByName(docs.select("doc_id", "text")), model).collect()}
    spans = [s.split(":") for s in found[99].spans.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-7777"), ("contact", "555-010-4321")
    ]
    assert found[0].spans == "" and found[0].n_email == 0


def test_words_without_digits_are_tagged(spark):
    rows = [(["number", "AB", "12", "34", "C", "is"], ["O", "B-identity", "I-identity", "I-identity", "I-identity", "O"]), (["the", "Page", "12", "of", "it"], ["O"] * 5), (["A", "word", "OF", "it"], ["O"] * 4)] * 5
    model = personal_data.train(spark.createDataFrame(rows, "words array<string>, tags array<string>"))
    texts = ["my number AB 56 78 C is here", "", "A word OF it", "the Page 34 of it, number AB 11 22 C"]
    found = personal_data.added_spans(texts, [[] for _ in texts], model)
    assert [[(k, t[a:b]) for k, a, b in spans] for t, spans in zip(texts, found)] == [[("identity", "AB 56 78 C")], [], [], [("identity", "AB 11 22 C")]]
    # The same tags as from decoding every word.
    words = " ".join(texts).split()
    scores = model.scores([personal_data.word_features(*personal_data._around(words, i)) for i in range(len(words))])
    assert np.allclose(scores, personal_data.WordNumbers(model).scores(["", *words, ""]))
    maybe = personal_data.undecided(scores, model.move, np.ones(len(words), bool))
    assert not model.decode([scores])[0][~maybe].any()


def test_long_digit_runs_and_random_strings_match_the_plain_patterns():
    text = "0" * 5000 + ".1.1.1 and " + "9" * 5000 + ".1.1.1"
    assert personal_data.pattern_spans(text) == [("ip", 0, 5006)]
    rng = np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(rng.choice(list("0123456789..--  +()@ab"), rng.integers(1, 60)))
        assert personal_data.pattern_spans(text) == brute.pattern_spans(text), text


def test_prediction_keeps_clashing_columns(spark):
    rows = [(i, "the cat and the dog" if i % 2 else "der Hund und die Katze", "en" if i % 2 else "de", 7.5, "own") for i in range(20)] + [(99, "und der Hund", None, 7.5, "own"), (100, "1 2", None, 7.5, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    kept = {r.doc_id: r for r in corpus_pipeline.identified(spark, docs, "").collect()}
    assert set(kept) == {*range(20), 99} and kept[99].lang == "de"
    assert {(r.score, r.lang_pred) for r in kept.values()} == {(7.5, "own")}


def test_all_stages_on_odd_rows(spark, docs, tmp_path):
    """Nulls, empty and very long texts, repeated rows and clashing columns go through every stage of the pipeline."""
    rows = docs.drop("fingerprint").withColumns({"lang": F.lit("xx"), "source": F.lit(None).cast("string"), "digest": F.lit(1)})
    rows.unionByName(rows.limit(5)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(brute.ODD_ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    texts = dict(DOCS)
    assert left and all(any(map(str.isalpha, texts[i])) for i in left)
    hit = {i for i, found in brute.contamination(DOCS, brute.ODD_ITEMS).items() if found[1]}
    assert not left & hit


@pytest.mark.parametrize("batches", [1, 3, 5])
def test_repeated_passages(spark, empty, batches):
    """Against counting every stretch; with texts that end, start or overlap in a repeat, and periodic ones."""
    rng = np.random.default_rng(2)
    letters = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    shared, page = letters(90), letters(300)
    texts = [None, "", "short", "x" * 500, "x" * 40, "ab" * 100, letters(20) + "ab" * 60 + letters(20), shared, shared[:60], letters(50) + shared + letters(7), shared[30:75] + letters(40)]
    texts += [page[:i] + "#" + page[i + 1 :] for i in range(5, 300, 23)] + [letters(35) + "é" + page[100:145], page, page]
    rows = list(enumerate(texts)) + [(3, "x" * 500), (None, shared)]
    table = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, row string")
    found = suffix_index.without_repeated_passages(table, length=40, batches=batches)
    got = sorted((str(r.doc_id), bytes(r.kept), tuple(map(tuple, r.removed))) for r in found.collect())
    assert got == sorted((str(i), *rest) for i, rest in brute.without_repeats(rows, 40))
    assert suffix_index.without_repeated_passages(empty, length=40).count() == 0


def test_fill_in_middle(docs, empty):
    found = fill_middle.restored(fill_middle.fill_in_middle(docs)).collect()
    texts = dict(DOCS)
    assert {r.doc_id: r.restored for r in found} == {i: t or "" for i, t in texts.items()}
    assert {r.doc_id: (r.n, r.form, r.output) for r in found} == {i: brute.fill_in_middle(i, t or "") for i, t in texts.items()}
    assert fill_middle.fill_in_middle(empty).count() == 0


def test_every_cut_can_be_undone():
    for text in ("a", "ab cd", "<P", "S>é<", "漢字 ab"):
        n = len(fill_middle.token_starts(np.frombuffer(text.encode(), np.uint8)))
        for a in range(n + 1):
            for b in range(n + 1):
                for order in (0, 99):
                    done = fill_middle.transform(text.encode(), [a, b, 0, order], 90, 20)
                    assert done.form != "plain" and fill_middle.restore(done.output, done.form).decode() == text
    assert fill_middle.transform(b"has <M> inside", [1, 2, 0, 0], 90, 20).form == "plain"


def test_cheapest_edits_match_exhaustive_search():
    rng = np.random.default_rng(4)
    for _ in range(400):
        symbols = "".join(rng.choice(list("suaoSUAx"), rng.integers(0, 9)))
        assert conversation_repair.cheapest_edits(symbols) == brute.cheapest_edits(symbols), symbols
    cost, audit = conversation_repair.cheapest_edits("x" * 3000 + "u" * 2001 + "a")
    assert (cost, len(audit)) == (4 * 3000 + 3 * 1000, 5002)


def test_conversation_repair(spark):
    # Chat turns made up for the test.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 4, "user", "Bye."),
        (2, None, None, None), (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, 5, "user", "cut of"), (None, 1, "assistant", "Yes."), (4, None, "user", " \t"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("content", F.lit(1))
    plans = conversation_repair.repair_plans(table)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert found == {1: (1, 0, 0, 0, 0, 3, "KKKKI"), 2: (1, 1, 1, 1, 3, 14, "DKDR"), None: (0, 0, 0, 0, 0, 3, "IK"), 4: (0, 1, 0, 0, 0, 4, "D")}
    left = {}
    for r in sorted(conversation_repair.repaired_turns(table, plans).collect(), key=lambda r: r.place):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert left == {
        1: [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!"), ("user", "Bye."), ("assistant", "")],
        2: [("user", "Why?"), ("assistant", "cut of")], None: [("user", ""), ("assistant", "Yes.")],
    }
    assert conversation_repair.repair_plans(table.limit(0)).count() == 0


def test_sequences_are_read_by_number(spark):
    """Long and short documents in turn, which end anywhere in a batch of rows."""
    path = tokenizer_path("byte_bpe_50k.json")
    rows = [(i, "many words " * (9000 if i % 3 else 5)) for i in range(12)]
    files = sequence_files.write_sequences(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), path, length=16).collect()
    library = Tokenizer.from_file(path)
    stream = np.concatenate([[*library.encode(t, add_special_tokens=False).ids, 0] for _, t in rows])
    before = 0
    for file in sorted(files, key=lambda r: r.shard):
        for k in {0, 1, 511, 512, 513, 1700, file.n_sequences - 1}:
            if k < file.n_sequences:
                ids, mask = sequence_files.read_sequence(file.path, k)
                expected = stream[before + 16 * k : before + min(16 * k + 16, file.n_ids)]
                assert ids[mask].tolist() == expected.tolist()
        before += file.n_ids
    assert before == len(stream)


def test_values_of_credential_names_are_findings(spark):
    # Made-up credentials.
    texts = [
        (1, 'password = "hunterTwoSecretPassPhrase" # x'), (2, "password: Tr0ub4dor&3x!"), (3, '{"db_pwd":"swordfish&co"}'), (4, "the key is on the desk: somewhere"),
        (5, "an internationalization"), (6, "api_key=abcdefgh"),
    ]
    found = secret_scan.findings(spark.createDataFrame(texts, "doc_id long, text string").withColumn("source", F.lit("src"))).collect()
    assert {(r.doc_id, r.candidate) for r in found} == {(1, "hunterTwoSecretPassPhrase"), (2, "Tr0ub4dor&3x!"), (3, "swordfish&co"), (6, "api_key=abcdefgh")}


def test_remembered_pieces_equal_the_library(monkeypatch):
    monkeypatch.setattr(sequence_files, "MEMO_PIECES", 500)
    tokenizer = sequence_files._tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    signs = ["a", "B", "é", "ɏ", "×", "'", "s", "re", ",", "_", " ", "  ", "\n", "1", "²", "ʰ", "́", "中", "\x85", "ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(5000)]
    encoder = sequence_files.PieceEncoder(tokenizer, "<u2", {})
    found = [ids for at in range(0, len(texts), 100) for ids in encoder.encode(texts[at : at + 100])]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in found] == [tokenizer.encode(t).ids for t in texts]
