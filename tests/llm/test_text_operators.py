"""Text operators on small documents, against plain versions and the tokenizers library."""

import os
import random
import time
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm import bpe, packing, personal_data, quality, secret_scan, simhash, token_store, toxicity, training
from adlens.llm.byte_tokens import ByteTokens
from adlens.llm.texts import tokenizer_file
from adlens.session import scratch_path

WORD, BYTE = "word_bpe_49k.json", "byte_bpe_50k.json"
SIGNS = [*" \t\n\x1c\xa0abcABCéΣς123'stm.,!日😀\x00", "  ", "<|endoftext|>", "'LL", "Ġ"]
#: Made up for the tests: nothing, odd, repeated and very long texts.
TEXTS = [None, "", " ", "a", "Same text, twice over here.", "Same text, twice over here.", "x " * 30_000, "é\n\n  ü <|endoftext|>b"]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, score double").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def random_texts(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(SIGNS) for _ in range(draw.randint(0, 30))) for _ in range(n)]


def test_word_bpe_equals_the_library():
    own, theirs = bpe.WordBpe(tokenizer_file(WORD)), library(WORD)
    for text in random_texts(3_000, 1):
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == theirs.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == theirs.decode(ids, skip_special_tokens=False)


def test_cached_byte_tokens_equal_the_library():
    own, theirs = ByteTokens(tokenizer_file(BYTE)), library(BYTE)
    texts = random_texts(3_000, 2)
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_encode_documents_handles_odd_rows(docs, no_docs):
    theirs = library(WORD)
    for row in bpe.encode_documents(docs, tokenizer_file(WORD)).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == theirs.encode(TEXTS[row.doc_id] or "").ids
    assert bpe.encode_documents(no_docs, tokenizer_file(WORD)).count() == 0


def test_packing_places_every_token_once(docs, no_docs):
    theirs, by_doc, by_sequence = library(BYTE), {}, {}
    rows = packing.pack_documents(docs, tokenizer_file(BYTE), 0, packing.Capacity(tokens=64)).collect()
    for r in rows:
        ids = np.array([*theirs.encode(TEXTS[r.doc_id] or "").ids, 0], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, len(ids)))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(by_doc) == len(TEXTS)
    for pieces in by_doc.values():
        assert sum(p[2] for p in pieces) == pieces[0][3]
        assert all(p[2] == 64 for p in pieces if p[0] > 0)
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places]).tolist()[:-1]]
        assert sum(n for _, n in places) <= 64
    assert packing.pack_documents(no_docs, tokenizer_file(BYTE)).count() == 0


def test_packed_sequences_hold_the_ids_of_their_pieces(docs, no_docs):
    theirs = library(BYTE)
    packed = packing.pack_documents(docs, tokenizer_file(BYTE), 0, packing.Capacity(tokens=64), with_ids=True).persist()
    expected = {}
    for r in packed.orderBy("sequence_id", "offset").collect():
        ids = [*theirs.encode(TEXTS[r.doc_id] or "").ids, 0][r.start : r.start + r.length]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        whole, lengths = expected.setdefault(r.sequence_id, ([], []))
        whole += ids
        lengths.append(len(ids))
    found = packing.sequence_ids(packed).collect()
    assert {r.sequence_id: (np.frombuffer(r.ids, "<u4").tolist(), r.lengths) for r in found} == expected
    assert packing.sequence_ids(packing.pack_documents(no_docs, tokenizer_file(BYTE), with_ids=True)).count() == 0


def plain_best_fit(lengths, room, weights):
    """Each piece in turn, longest first, into the open sequence whose weighted rest is smallest."""
    sequences, places = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = (lengths[i], 1, lengths[i] ** 2)
        rests = [tuple(a - b for a, b in zip(left, need, strict=True)) for left in sequences]
        open_to = [j for j, rest in enumerate(rests) if min(rest) >= 0]
        if not open_to:
            sequences.append(room)
            rests.append(tuple(a - b for a, b in zip(room, need, strict=True)))
            open_to = [len(rests) - 1]
        best = min(open_to, key=lambda j: sum((w * r / m) ** 2 for w, r, m in zip(weights, rests[j], room, strict=True)))
        sequences[best], places[i] = rests[best], best
    return len(sequences), places


@pytest.mark.parametrize(("pieces", "cost"), [(None, None), (4, None), (None, 2_600)])
def test_packing_fills_sequences_as_plain_best_fit_does(pieces, cost):
    lengths = np.random.default_rng(3).integers(1, 51, 400)
    capacity = packing.Capacity(tokens=50, pieces=pieces, cost=cost)
    sequence, _ = packing.pack(lengths, capacity)
    count, places = plain_best_fit(lengths.tolist(), (50, pieces or 50, cost or 2_500), capacity.weights)
    assert len(set(sequence)) == count
    filled = np.bincount([places[i] for i in range(len(lengths))], lengths)
    assert sorted(np.bincount(sequence, lengths)) == sorted(filled)


def test_packing_keeps_every_limit():
    lengths = np.array([5, 5, 5, 5, 1, 1, 1, 1, 10])
    sequence, _ = packing.pack(lengths, packing.Capacity(tokens=10, pieces=2, cost=100))
    for s in set(sequence):
        inside = lengths[sequence == s]
        assert inside.sum() <= 10 and len(inside) <= 2 and (inside**2).sum() <= 100


def test_token_store_round_trip_and_short_access(spark, docs, no_docs):
    theirs, path = library(BYTE), scratch_path(spark, "store-test")
    token_store.write_token_store(docs, tokenizer_file(BYTE), 2, path)
    starts = token_store.shard_starts(spark, path)
    rows = token_store.read_token_store(spark, path).join(starts, ["range", "shard"]).orderBy("doc_id").collect()
    before = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*theirs.encode(text or "").ids, 2]
        assert row.shard_start + row.start == before
        before += len(ids)
    one = token_store.read_token_store(spark, path, [4]).collect()
    assert [(r.doc_id, r.start, r.ids) for r in one] == [(4, rows[4].start, rows[4].ids)]
    assert one[0].start > 0
    empty = scratch_path(spark, "store-test")
    token_store.write_token_store(no_docs, tokenizer_file(BYTE), 2, empty)
    assert token_store.read_token_store(spark, empty).count() == 0


def naive_fingerprint(text):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, no_docs):
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdef") for _ in range(6)) for _ in range(300)]
    texts = [None, "", "One Two", "one two"]
    for _ in range(25):
        base = [draw.choice(words) for _ in range(120)]
        for _ in range(4):
            changed = list(base)
            for _ in range(draw.randint(0, 3)):
                changed[draw.randrange(120)] = draw.choice(words)
            texts.append(" ".join(changed))
    prints = [naive_fingerprint(t or "") for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == dict(
        enumerate(zip(prints, component, strict=True))
    )
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("rows", [1, 10**6, 10**8, 10**10])
def test_every_close_pair_agrees_under_a_mask(rows):
    draw, masks = random.Random(4), simhash.agreement_masks(rows, 4)
    for _ in range(500):
        differing = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(differing & mask == 0 for mask in masks)


def test_plain_personal_data_equals_the_patterns():
    parts = ["@", "@", ".", ".", "a", "b", "-", "+", "1", "2", "25", "255", "300", " ", "(", "x@y.z", "é", "4111 1111 1111 1111"]
    draw = random.Random(5)
    for _ in range(5_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 30)))
        found = personal_data.find_plain(text)
        mails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in mails]
        numbers = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        wanted = [m.span() for m in numbers if all(int(p) < 256 for p in m.group().split("."))]
        assert [s[1:] for s in found if s[0] == "ip"] == wanted


#: Addresses and numbers made up for the test.
@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("to jo.doe [at] mail (dot) example (dot) com now", [("email", "jo.doe [at] mail (dot) example (dot) com")]),
        ("jо@exаmple.com", [("email", "jо@exаmple.com")]),
        ("ip one two dot one dot one dot two", [("ip", "one two dot one dot one dot two")]),
        ("call plus four nine one two three four five six", [("phone", "plus four nine one two three four five six")]),
        ("ask jane dot doe at mail dot org", [("email", "jane dot doe at mail dot org")]),
        ("ask jane (dot) m (dot) doe (at) mail.org", [("email", "jane (dot) m (dot) doe (at) mail.org")]),
        ("call +1 202 five 55 01 four 7 now", [("phone", "+1 202 five 55 01 four 7")]),
        ("ip 192 dot one six eight dot 1 dot two", [("ip", "192 dot one six eight dot 1 dot two")]),
        ("look at example.com, one of three", []),
        ("plus 10 000 000 more, from 2 one-way trips", []),
    ],
)
def test_disguised_personal_data_maps_back(text, found):
    assert [(kind, text[a:b]) for kind, a, b in personal_data.find_all(text)[1]] == found


def test_masked_personal_data(spark):
    # Made-up names, addresses and numbers.
    rows = [
        (1, "Write to jane (dot) doe at mail dot org, or a.b@c.de!", "Write to [email], or [email]!"),
        (2, "From 10.0.0.255 to 300.1.1.1", "From [ip] to 300.1.1.1"),
        (3, "Call +1 202 555 0147.", "Call [phone]."),
        (4, "Nothing here", "Nothing here"),
        (5, None, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, expected string")
    found = personal_data.mask_personal_data(docs, "text", "clean").collect()
    assert [r.clean for r in found] == [r.expected for r in found] and len(found) == 5
    assert "@" not in personal_data.masked("x@y.zz " * 5_000)


def test_addresses_with_very_long_numbers():
    text = "0" * 5000 + "1.2.3.4 " + "9" * 5000 + ".2.3.4"  # made up: the first is 1.2.3.4 with leading zeros
    assert personal_data.find_plain(text) == [("ip", 0, 5007)]


def test_too_wide_a_distance_is_refused(spark):
    prints = spark.createDataFrame([(1, 1)], "fingerprint long, owner long")
    with pytest.raises(ValueError):
        simhash.fingerprint_links(prints, 8)


def test_scans_handle_odd_rows(docs, no_docs):
    model = secret_scan.fit_random_strings(docs)
    assert {r.spans for r in secret_scan.find_secrets(docs, model).collect()} == {""}
    assert {r.spans for r in personal_data.find_personal_data(docs).collect()} == {""}
    assert secret_scan.find_secrets(no_docs, secret_scan.fit_random_strings(no_docs)).count() == 0
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_random_looking_strings_are_secrets():
    draw = random.Random(6)  # the secrets are made up here
    signs = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"

    def token():
        return "".join(draw.choice(signs) for _ in range(32))

    words = ["customer_address", "request", "response2"] * 200
    model = secret_scan.from_counts(secret_scan.count_pairs(words, [token() for _ in range(400)]))
    hidden = token()
    text = f"call customer_address_response2 with {hidden} and password=hunter22"
    assert secret_scan.masked(text, model) == "call customer_address_response2 with [secret] and [secret]"


def test_keys_of_letters_and_values_after_a_name_are_secrets():
    draw = random.Random(8)  # the secrets are made up here
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def token(signs, n):
        return "".join(draw.choice(signs) for _ in range(n))

    words = ["customer_address", "request", "response", "secret_access_key", "configuration"]
    keys = [token(letters + "0123456789", 32) for _ in range(400)]
    model = secret_scan.from_counts(secret_scan.count_pairs(words * 200, keys))
    assert secret_scan.masked(f"use {token(letters, 24)} now", model) == "use [secret] now"
    value = token(letters + "0123456789", 20)
    assert secret_scan.masked(f"aws_secret_access_key={value}== ok", model) == "aws_secret_access_key=[secret] ok"
    plain = "customer_address_configuration=response_configuration"
    assert secret_scan.masked(plain, model) == plain


def test_a_rare_known_secret_is_learnt_from(spark):
    words = "the customer_address of this request and the response follow below"
    secret = "password=q7Zt0XbL9vRk2MwY5sHd"  # made up for the test
    texts = spark.range(3_000).selectExpr("id as doc_id", f"if(id = 1234, '{secret}', '{words}') as text")
    model = secret_scan.fit_random_strings(texts)
    assert model.score("Jx4Tq9ZbW1nKc7VfR3gP") > 0 > model.score("customer_address_response")


def test_places_apart_from_known_spans():
    known = [("hex", 5, 9), ("assign", 6, 20), ("hex", 7, 8), ("hex", 30, 31)]
    places = [(0, 5), (0, 6), (8, 9), (19, 22), (20, 30), (30, 40), (31, 50)]
    wanted = [(a, b) for a, b in places if not any(s < b and a < e for _, s, e in known)]
    assert secret_scan.apart(places, known) == wanted == [(0, 5), (20, 30), (31, 50)]


def test_a_long_list_of_hashes_takes_time_in_proportion():
    model = secret_scan.from_counts(np.ones((2, secret_scan.SYMBOLS, secret_scan.SYMBOLS)))
    hashes = " ".join(f"{i:064x}" for i in range(60_000))
    start = time.process_time()
    known, found = secret_scan.find_all(hashes, model)
    assert len(known) == len(found) == 60_000 and time.process_time() - start < 20  # all pairs would take minutes


def made_corpus(spark, n=900):
    """Invented sentences; every fifth holds an insult, every seventh is shouted junk."""
    draw = random.Random(7)
    words = ["".join(draw.choice("aeilnorst") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = [draw.choice(words) for _ in range(60)]
        if i % 5 == 0:
            text[draw.randrange(60)] = draw.choice(["blockhead", "nitwit"])
        joined = " ".join(text)
        rows.append((i, "!! ".join(text).upper() if i % 7 == 0 else joined, int(i % 5 == 0), int(i % 7 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_classifiers_on_held_out_documents(spark, docs, no_docs):
    corpus = made_corpus(spark)
    texts, labels = corpus.select("doc_id", "text"), corpus.select("doc_id", "toxic", "quality")
    train = F.col("doc_id") % 3 != 0
    toxic = toxicity.fit_toxicity(texts, labels, train)
    good = quality.fit_quality(texts, labels, train)
    test = corpus.filter(~train)
    kept = ["toxic", "quality"]
    found = toxicity.score_toxicity(test, toxic, kept).collect()
    assert np.mean([(r.score >= 0.3) == r.toxic for r in found]) > 0.97
    found = quality.score_quality(test, good, kept).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in found]) > 0.97
    for model, score in ((toxic, toxicity.score_toxicity), (good, quality.score_quality)):
        assert all(0 <= r.new_score <= 1 for r in score(docs, model, docs.columns, score_col="new_score").collect())
    no_labels = labels.limit(0)
    assert quality.fit_quality(texts, no_labels, train).score("any") == pytest.approx(0.5)
    assert toxicity.fit_toxicity(no_docs, no_labels, train).score("any") < 0.01


TOXIC_COLUMNS = ("doc_id", "text", "toxic")


def test_toxic_labels_without_a_document_take_no_place(spark):
    texts = spark.range(40).selectExpr("id as doc_id", "concat('text ', id) as text")
    labels = spark.range(400).selectExpr("id as doc_id", "int(id >= 20) as toxic")
    sample, prior = toxicity.toxic_sample(texts, labels, F.lit(True), *TOXIC_COLUMNS, max_positive=20)
    assert (sample.count(), prior) == (20, 0.5)


def test_repeated_ids_do_not_enlarge_the_training_samples(spark):
    texts = spark.range(300).selectExpr("id % 3 as doc_id", "concat('text ', id) as text")
    labels = spark.range(90).selectExpr("id % 3 as doc_id", "1 as toxic", "1 as quality")
    assert toxicity.toxic_sample(texts, labels, F.lit(True), *TOXIC_COLUMNS, max_positive=20)[0].count() == 20
    assert quality.labelled_sample(texts, labels, F.lit(True), max_labelled=25).count() == 25


def test_counts_of_very_long_texts_reach_training(spark):
    text = "again " * 70_000
    row = spark.createDataFrame([(1, text, 1)], "doc_id long, text string, quality int")
    sample = quality.labelled_sample(row, row.drop("text"), F.lit(True)).first()
    assert np.frombuffer(sample.counts, np.uint32).max() == quality.counted(text)[1].max() > 65_535


def test_every_unlabelled_document_is_learnt_from(spark):
    corpus = made_corpus(spark)
    whole = toxicity.fit_toxicity(corpus.drop("toxic"), corpus.drop("text"), F.lit(True))
    parts = toxicity.fit_toxicity(corpus.drop("toxic"), corpus.drop("text"), F.lit(True), block_rows=300)
    assert (whole.features == parts.features).all() and len(whole.features)
    for text in ("such a nitwit here", "nothing of the kind"):
        assert abs(whole.score(text) - parts.score(text)) < 0.1


def test_a_sample_ends_at_its_size_in_bytes(spark):
    rows = spark.range(50_000).selectExpr("id")
    assert training.in_one_task(rows, lambda r: [x[0] for x in r[:3]], ["id"]) == [0, 1, 2]
    assert training.in_one_task(rows.limit(0), len, ["id"]) == 0
    assert 0 < training.in_one_task(rows, len, ["id"], max_bytes=80_000) < 50_000


def test_short_documents_fill_their_sequences(spark):
    texts = spark.range(20_000).selectExpr("id as doc_id", "'a few short words' as text")
    packed = packing.pack_documents(texts, tokenizer_file(BYTE))
    total, used = packed.agg(F.sum("length"), F.countDistinct("sequence_id")).first()
    assert used <= -(-total // (2_048 // 5 * 5))
