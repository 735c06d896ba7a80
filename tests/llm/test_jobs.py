"""What the corpus jobs return for small tables on disk, against digests made in plain Python."""

import os
import struct
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import jobs

# Made-up texts with invented contact data: a null, an empty one, copies that differ in case, other scripts.
TEXTS = {
    3: "write to ann@mail.example or 10.0.0.7", 5: None, 8: "", 11: "Été 漢字 call +1 (504) 555-2652 now",
    12: "WRITE TO ANN@MAIL.EXAMPLE OR 10.0.0.7", 20: "card 4111 1111 1111 1111 and 300.1.1.1", 21: "ÉTÉ", 22: "été",
}


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", f"s{i % 2}") for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2) for i in TEXTS]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    pages = [(1, "http://A.example.net/en/x?q"), (2, "https://shop.example.com/de/"), (3, None), (4, "http://news.org/fr/1#t"), (5, "http://b.net")]
    spark.createDataFrame(pages, "page_id bigint, url string").write.parquet(f"{path}/pages.parquet")
    return path


def test_personal_data_digest(spark, folder):
    got = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    spans = {i: "" for i in TEXTS} | {3: "email:9:25,ip:29:37", 12: "email:9:25,ip:29:37", 11: "phone:12:29", 20: "card:5:24"}
    assert {i: r.base_sha256 for i, r in got.items()} == {i: digest(s) for i, s in spans.items()}
    assert {i: r.spans for i, r in got.items()} == spans
    assert (got[3].n_email, got[3].n_ip, got[20].n_card, got[20].n_ip, got[11].n_phone) == (1, 1, 1, 0, 1)


def test_exact_copies_keep_the_largest_id(spark, folder):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in jobs.find_exact_copies(spark, folder).collect()}
    lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text or "")
    keep = {i: max(k for k, other in TEXTS.items() if lower(other) == lower(text)) for i, text in TEXTS.items()}
    size = lambda i: sum(k == keep[i] for k in keep.values())
    assert got == {i: (keep[i], size(i), keep[i] == i, digest(lower(text))) for i, text in TEXTS.items()}
    assert keep[3] == 12 and keep[5] == 8 and keep[21] == 21


def test_edited_texts_take_the_start_of_the_next(spark, folder):
    got = {r.doc_id: r for r in jobs.fingerprint_documents(spark, folder).collect()}
    ids = sorted(TEXTS)
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        text, other = TEXTS[i] or "", TEXTS[following] or ""
        half = len(text) // 2
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == digest(text[: len(text) - half] + other[:half]), i


def test_encoded_digests_equal_the_tokenizers_library(spark, folder):
    vocabulary = lambda name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library = vocabulary("word_bpe_49k.json")
    for r in jobs.encode_documents(spark, folder).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        want = (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), digest(library.decode(ids, skip_special_tokens=False)))
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == want
    library, start = vocabulary("byte_bpe_50k.json"), 0
    stored = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in jobs.store_token_files(spark, folder).collect()}
    for i in sorted(TEXTS):
        ids = [*library.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0]
        assert stored[i] == (start, len(ids), crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_page_verdicts(spark, folder):
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.judge_page_urls(spark, folder).collect()}
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("shop.example.com", "/de/", "example.com/de/", "block"),
        3: ("", "", None, "allow"), 4: ("news.org", "/fr/1", "org/fr/", "allow"), 5: ("b.net", "", None, "allow"),
    }


def test_labels_of_held_out_documents_are_never_read(spark, folder):
    got = {r.doc_id: r for r in jobs.score_document_quality(spark, folder).collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: crc32(str(i).encode()) % 4 == 2 for i in TEXTS}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
