"""Text operators against plain versions, on small texts made up for the tests."""

from __future__ import annotations

import gzip
import os
import re
import zlib
from base64 import b64encode, encodebytes
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import known_language, one_of_near_copies
from ledgerline.llm.byte_bpe import SPLIT, decode_ids, default_ranks_file, encode_texts, read_ranks
from ledgerline.llm.languages import with_language
from ledgerline.llm.line_labels import fit_line_model, line_quality
from ledgerline.llm.mixing import mix_documents
from ledgerline.llm.near_text import near_text_groups
from ledgerline.llm.quality_model import quality_scores
from ledgerline.llm.secret_layers import secret_spans
from ledgerline.llm.secret_scan import find_secrets
from ledgerline.llm.text_measures import Measures
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.words import Words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "Señor İ ſ\x85x   y", "!!!", "a b\n\na b\r\n a b", "It's we'll, 12 345.", "é" * 3000]


def _docs(spark, texts, first=0):
    return spark.createDataFrame([(first + k, x, "en", "s", 0) for k, x in enumerate(texts)], DOCS)


def _sentence(random, words, size):
    return " ".join(random.choice(words, size))


def test_near_text_groups_match_all_pairs(spark):
    random = np.random.default_rng(3)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = list(ODD)
    for _ in range(25):
        base = _sentence(random, vocabulary, 60).split()
        for _ in range(4):
            copy = list(base)
            for at in random.choice(60, random.integers(0, 6), replace=False):
                copy[at] = "new"
            texts.append(" ".join(copy))
    texts += ["One", texts[-1], texts[-1].upper()]

    def shingles(text):
        words = [re.sub("[A-Z]", lambda x: x[0].lower(), x) for x in WORD.findall(text or "")]
        return {tuple(words[k:k + 2]) for k in range(max(len(words) - 1, min(len(words), 1)))}

    sets, group = [shingles(x) for x in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * max(len(sets[a] | sets[b]), 1):
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    rows = near_text_groups(_docs(spark, texts), shingle_words=2).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in rows} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in range(len(texts))}


def test_a_repeated_id_joins_the_groups_of_its_texts(spark):
    one, two, three = (" ".join(f"{mark}{k}" for k in range(30)) for mark in "abc")
    rows = [(5, one), (7, one), (7, two), (9, two), (11, three), (11, three), (12, None)]
    found = near_text_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id, x.component_id) for x in found) == [
        (5, 5), (7, 5), (7, 5), (9, 5), (11, 11), (11, 11), (12, 12)]


def test_near_text_groups_joined_by_their_edges_alone(spark):
    # Each text shares 85 percent of its words with the next one, and too few with others.
    texts = [" ".join(f"w{k}" for k in range(start, start + 200)) for start in range(0, 400, 16)]
    rows = near_text_groups(_docs(spark, texts), shingle_words=1).collect()
    assert {x.component_id for x in rows} == {0}


def test_text_measures_match_plain_counts():
    texts = [*ODD, "x # | y\nx # | y\n\nx # | y", "a b c d e f a b c d e", "a " * 9, "q\n q\nq "]
    counts = Measures(Words(pa.array(texts))).per_text()
    for k, text in enumerate(x or "" for x in texts):
        words, covered, earlier, repeats = WORD.findall(text), set(), set(), 0
        windows = [tuple(words[a:a + 5]) for a in range(len(words) - 4)]
        for a, window in enumerate(windows):
            if Counter(windows)[window] > 1:
                covered.update(range(a, a + 5))
        for line in filter(WORD.search, text.split("\n")):
            repeats += line in earlier
            earlier.add(line)
        assert [int(x[k]) for x in counts.values()] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)]


def test_byte_bpe_equals_library_and_round_trips(spark):
    docs = _docs(spark, ODD).withColumn("ids", F.lit("clash"))
    ranks = default_ranks_file()
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks), special_tokens={})
    for row in decode_ids(encode_texts(docs, ranks), ranks).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_token_files_hold_the_library_ids(spark, scratch_dir):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start = Tokenizer.from_file(model), 0
    write_token_files(_docs(spark, ODD).orderBy(F.desc("doc_id")), model, f"{scratch_dir}/files")
    rows = sorted(read_token_files(spark, f"{scratch_dir}/files").collect())
    assert len(rows) == len(ODD)
    for row, text in zip(rows, ODD, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, zlib.crc32(row.ids)) == (start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_secrets_in_plain_sight_and_in_layers(spark):
    secret = 'Token = "abc123def" '  # an invented credential
    wrapped = b64encode(b64encode(secret.encode())).decode()
    assert [tuple(x) for x in secret_spans(f"é {secret}")] == [("assign", 2, 20, 0)]
    assert [tuple(x) for x in secret_spans(f"é {wrapped} x")] == [("assign", 2, 2 + len(wrapped), 2)]
    assert secret_spans("token=token:abcdefgh token: abcde") == []
    clean = [x.clean_text for x in find_secrets(_docs(spark, [None, "", f"a {secret}b"])).orderBy("doc_id").collect()]
    assert clean == [None, "", 'a [secret]" b']


def test_secrets_in_short_wrapped_and_joined_base64():
    # Invented credentials.
    def coded(text):
        return b64encode(text.encode()).decode()

    assert [tuple(x) for x in secret_spans(f"a {coded('token=abc123')} b")] == [("assign", 2, 18, 1)]
    assert len(secret_spans(coded("secret=abc123"))) == 1
    path = "host.test/login/" + coded("password=hunter22")
    assert [tuple(x) for x in secret_spans(f"{path}/next")] == [("assign", 16, len(path), 1)]
    assert len(secret_spans(f"x-{coded('password=hunter22')}-y")) == 1
    noise = sha256(b"noise").hexdigest().upper().replace("A", "\n")
    for before in range(40, 58):
        text = f"{noise[:before]} password=hunter22 {noise}".encode()
        for data in (text, zlib.compress(text)):
            for line_end in ("\n", "\r\n  "):
                assert len(secret_spans("see\n" + encodebytes(data).decode().replace("\n", line_end))) == 1


def test_secrets_beside_unreadable_characters():
    secret = "password=hunter22"  # an invented credential
    for text in (f"\U0001F600 {secret}", f"\0{secret}\x1b"):
        assert len(secret_spans(b64encode(text.encode()).decode())) == 1
    for code in ("latin-1", "utf-16", "utf-16-be", "utf-32"):
        assert len(secret_spans(b64encode(f"é {secret} é".encode(code)).decode())) == 1


def test_secrets_anywhere_in_compressed_data():
    secret = b" password=hunter22 "  # an invented credential
    long = gzip.compress("é".encode() * (1 << 25) + b"x" + secret)
    for data in (long, gzip.compress(b"one") + gzip.compress(secret), gzip.compress(gzip.compress(secret))):
        assert len(secret_spans(b64encode(data).decode())) == 1
    for before in range((1 << 20) - 20, 1 << 20, 3):
        assert len(secret_spans(b64encode(zlib.compress(b"." * before + secret)).decode())) == 1


def test_each_secret_of_an_encoded_text_has_its_span():
    settings = "\n".join(f"password=hunter2{k}" for k in range(5))  # invented credentials
    for code in (b64encode(settings.encode()).decode(), "".join(f"%{x:02X}" for x in settings.encode())):
        spans = secret_spans(f"x {code} y")
        assert len(spans) == 5
        assert all(a.end <= b.start for a, b in zip(spans, spans[1:], strict=False))


def test_corpus_without_languages_keeps_all_texts_with_letters(spark):
    docs = _docs(spark, [None, "", "12 !", "some words", "é"]).withColumn("lang", F.lit(None).cast("string"))
    rows = known_language(spark, docs, "").collect()
    assert sorted((x.doc_id, x.lang) for x in rows) == [(3, None), (4, None)]


def test_one_row_stays_of_each_group_of_near_copies(spark):
    first, second, third, fourth = (" ".join(f"{x}{k}" for k in range(40)) for x in "abcd")
    rows = [(5, first), (7, first), (7, second), (7, second), (None, second), (None, third), (None, third),
            (9, fourth), (3, fourth + " more")]
    docs = spark.createDataFrame([(*x, "en", "s", 0) for x in rows], DOCS)
    kept = one_of_near_copies(spark, docs, "").collect()
    assert sorted((x.text, x.doc_id) for x in kept) == [
        (first, 5), (second, 7), (third, None), (fourth + " more", 3)]


def test_stages_keep_the_documents_own_columns(spark):
    docs = _docs(spark, ["some words here", "more words there"])
    own = docs.withColumns({"score": F.lit("own"), "copy": F.lit(7), "copies": F.lit(8), "taken_id": F.lit(9)})
    assert {tuple(x)[-4:] for x in known_language(spark, own, "").collect()} == {("own", 7, 8, 9)}
    mixed = mix_documents(own, share=2.0).collect()
    assert len(mixed) == 4 and {tuple(x)[-4:] for x in mixed} == {("own", 7, 8, 9)}


def test_rows_that_share_a_hash_by_chance_stay(spark, monkeypatch):
    text = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(k, text + f" {k}", "en", "s", 0) for k in range(3)], DOCS)
    assert one_of_near_copies(spark, docs, "").count() == 1
    real_hash = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(1).cast("long") if columns[0] == "doc_id" and len(columns) == 3
                        else real_hash(*columns))
    assert one_of_near_copies(spark, docs, "").count() == 3


@pytest.fixture(scope="module")
def real(spark, tables_medium):
    return (spark.read.parquet(f"{tables_medium}/documents.parquet"),
            spark.read.parquet(f"{tables_medium}/labels.parquet"))


def test_models_on_held_out_documents(real):
    docs, labels = real
    languages = with_language(docs).where("crc32(cast(doc_id as string)) % 3 = 1")
    assert languages.where("lang = lang_pred").count() >= 0.95 * languages.count()
    scores = quality_scores(docs, labels).where("held_out").join(labels, "doc_id")
    assert scores.where("predicted = quality").count() >= 0.95 * scores.count()
    lines = line_quality(docs, fit_line_model(docs, labels)).where("not base_failed").join(labels, "doc_id")
    assert lines.where("kept = (quality = 1)").count() >= 0.95 * lines.count()


def test_models_without_labels_or_rows(spark):
    docs, labels = _docs(spark, ODD).withColumn("lang", F.lit(None).cast("string")), "doc_id long, quality int"
    none = spark.createDataFrame([], labels)
    assert {x.lang_pred for x in with_language(docs).collect()} == {"und"}
    assert {x.score for x in quality_scores(docs, none).collect()} == {0.5}
    assert line_quality(docs, fit_line_model(docs, none)).count() == len(ODD)
    assert quality_scores(docs.limit(0), none).count() == near_text_groups(docs.limit(0)).count() == 0


def test_word_hashes_depend_on_the_word_alone():
    words = Words(pa.array(["ab ba", None, "ba  ab", "ab"]))
    hashes = words.hashes().tolist()
    assert hashes[0] == hashes[3] == hashes[4] != hashes[1] == hashes[2]
    assert sha256(words.data.tobytes()).digest() == sha256(b"ab baba  abab").digest()
