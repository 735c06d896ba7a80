"""Compressed token files, on texts made up for the tests."""

import os
import random
import struct
import weakref
import zlib

import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from ledgerloom.llm import jobs, token_files

R = random.Random(3)
ODD = ["", " ", "  a  b ", "\n\nx\n y", "it's  'so' 's <|endoftext|> x<|endoftext|>", "tab\t\tend ", "漢字 と　かな", "a\u0085b ᠎ c\x1c d\x1f", "9" * 3000, "😀 é é"]
TEXTS = ODD + ["".join(R.choice("ab's .\n\t  é9<|") for _ in range(R.randrange(60))) for _ in range(300)]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_cached_words_give_the_ids_of_whole_texts(tokenizer):
    encoder = token_files.CachedEncoder(tokenizer, most_bytes=20_000)
    for at in range(0, 2 * len(TEXTS), 20):
        some = (TEXTS + TEXTS)[at : at + 20]
        for text, ids in zip(some, encoder.encode(some), strict=True):
            assert ids == packed(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_a_worker_keeps_one_encoder(vocabulary, monkeypatch):
    """Each call shares its vocabulary under a new name; encoders of earlier calls must not fill the worker's memory."""
    monkeypatch.setattr(token_files.SparkFiles, "get", lambda name: vocabulary)
    earlier = weakref.ref(token_files._encoder("first.json"))
    earlier().encode(["a b c"])
    assert token_files._encoder("first.json") is earlier()
    token_files._encoder("second.json")
    assert earlier() is None


def test_long_first_words_are_not_kept(tokenizer):
    encoder = token_files.CachedEncoder(tokenizer)
    texts = ["漢字" * 500, "short"]  # the first has no spaces at all
    assert encoder.encode(texts) == [packed(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert encoder._short_ids.cache_info().currsize == 1


def test_files_return_every_document_in_order(spark, tokenizer, vocabulary):
    rows = [(R.randrange(200), t, "kept", "kept") for t in TEXTS] + [(None, "null key", "", ""), (7, None, "", ""), (7, None, "", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string, ids string").repartition(5)
    files = token_files.write_token_files(docs, vocabulary, end_id=0)
    got = token_files.read_documents(token_files.list_documents(files)).orderBy("start").collect()
    want = sorted((-1 if k is None else k, packed([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])) for k, t, *_ in rows)
    assert sorted((-1 if r.key is None else r.key, r.ids) for r in got) == want
    assert [-1 if r.key is None else r.key for r in got] == [k for k, _ in want]
    start = 0
    for r in got:
        assert (r.start, 4 * r.n_tokens) == (start, len(r.ids))
        start += r.n_tokens
    # Any program for the format gets all ids of a file in a row.
    first = files.orderBy("part").first()
    with open(first.file.removeprefix("file:"), "rb") as f:
        plain = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    assert plain == b"".join(r.ids for r in got[: first.documents])


def test_single_documents_are_read_alone_and_damage_is_found(spark, vocabulary):
    docs = spark.createDataFrame([(i, f"text {i} " * 50) for i in range(40)], "doc_id int, text string").coalesce(1)
    listed = token_files.list_documents(token_files.write_token_files(docs, vocabulary, end_id=0), "int")
    place = listed.filter("key = 17").first()
    name = place.file.removeprefix("file:")
    with open(name, "rb") as f:
        data = bytearray(f.read())
    before = bytes(data[: place.offset])
    data[: place.offset] = bytes(len(before))  # every frame before it is destroyed
    read = lambda d: token_files.read_frames(pa.BufferReader(bytes(d)), place.offset, place.sizes, place.checksums)
    assert len(read(data)) == 4 * place.n_tokens
    assert token_files.read_documents(listed.filter("key = 17")).count() == 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.read_frames(pa.BufferReader(bytes(data)), place.offset, place.sizes, [c ^ 1 for c in place.checksums])


def test_long_documents_take_several_frames(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 16)
    out = pa.BufferOutputStream()
    writer = token_files.TokenFileWriter(out)
    ids = packed(range(11))
    writer.add(ids)
    writer.name(pa.array([5]))
    writer.finish()
    source = pa.BufferReader(out.getvalue())
    listed, entries = token_files.read_directory(source)
    assert listed.to_pylist() == [{"key": 5, "n_tokens": 11}] and entries["size"].tolist() == [16, 16, 12]
    assert token_files.read_frames(source, 0, entries["compressed"].tolist(), entries["checksum"].tolist()) == ids


def test_no_documents_give_no_files(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    files = token_files.write_token_files(docs, vocabulary, end_id=0)
    assert files.count() == 0 and token_files.read_documents(token_files.list_documents(files)).count() == 0


def test_job_returns_places_and_checksums(spark, data_dir, tokenizer):
    location = f"{data_dir}/sf0.001"
    start = 0
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{location}/documents.parquet").collect()}
    got = {r.doc_id: r for r in jobs.store_token_files(spark, location).collect()}
    assert len(got) == len(docs)
    for key in sorted(docs):
        ids = packed([*tokenizer.encode(docs[key] or "", add_special_tokens=False).ids, 0])
        assert got[key][1:] == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
