"""Store token ids in compressed files from which single documents can be read.

A file holds one zstandard frame for each document, so a reader decompresses
only what it asks for; documents of more than FRAME_BYTES take several. Two
frames that other programs skip follow:

- the directory, an Arrow stream of (key, n_tokens) in the order of the frames;
- the seek table of the public seekable zstandard format: compressed size,
  decompressed size and checksum (the lower half of xxh64) of every frame
  before it, then a footer of nine bytes.

Decompressing a whole file gives the ids of all its documents in a row, as
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.shared_files import share_files
from ledgerloom.session import run_dir, write_and_read

FRAME_BYTES = 1 << 26
CACHE_BYTES = 48 << 20
FIRST_WORDS, FIRST_LETTERS = 50_000, 64
ENCODED_TEXTS = 256
OUTPUT_BYTES = 8 << 20

SKIPPED_MAGIC, SEEK_TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

SPACE_BESIDE_SPACE = regex.compile(r" \s|\s ")
SINGLE_SPACE = regex.compile(r"(?<!\s) (?!\s)")


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _token_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class CachedEncoder:
    """Encodes texts with a byte-level `tokenizers` vocabulary, each distinct word once.

    Such a vocabulary never joins letters across a single space, which belongs
    to the word after it. So texts are cut there, and known words come from a
    cache of bounded size.
    """

    def __init__(self, tokenizer: Tokenizer, most_bytes: int = CACHE_BYTES):
        self.tokenizer, self.most_bytes = tokenizer, most_bytes
        self.known: dict[str, bytes] = {}  # words that follow a space
        self.used = 0
        # Neither refers to this object, so that its memory is free as soon as it is dropped.
        self._ids = functools.partial(_token_ids, tokenizer)
        self._short_ids = functools.lru_cache(FIRST_WORDS)(self._ids)

    def first_ids(self, word: str) -> bytes:
        """A text without spaces is a single first word; long ones are not kept."""
        return self._short_ids(word) if len(word) <= FIRST_LETTERS else self._ids(word)

    def _learn(self, words: set[str]) -> None:
        """Encode new words as one text, which is several times as fast as one by one."""
        odd = [w for w in words if not w or w[0].isspace() or w[-1].isspace()]
        plain = list(words.difference(odd))
        self.known.update((w, self._ids(" " + w)) for w in odd)
        found = self.tokenizer.encode("".join([" " + w for w in plain]), add_special_tokens=False)
        lengths = np.fromiter(map(len, plain), np.int64, len(plain)) + 1
        starts = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
        ends = (4 * np.searchsorted(starts, np.cumsum(lengths))).tolist()
        ids = np.array(found.ids, "<u4").tobytes()
        self.known.update((w, ids[a:b]) for w, a, b in zip(plain, [0, *ends], ends))
        self.used += 160 * len(words) + int(lengths.sum()) + len(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [SINGLE_SPACE.split(t) if SPACE_BESIDE_SPACE.search(t) else t.split(" ") for t in texts]
        firsts = [self.first_ids(words.pop(0)) for words in split]
        if self.used > self.most_bytes:
            self.known, self.used = {}, 0
        self._learn(set().union(*split).difference(self.known))
        known = self.known
        return [first + b"".join([known[w] for w in words]) for first, words in zip(firsts, split, strict=True)]


class TokenFileWriter:
    """Writes one file, document by document."""

    def __init__(self, out, level: int = 3):
        self.out, self.compressor = out, zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []
        self.keys: list[pa.Array] = []
        self.counts: list[int] = []

    def add(self, ids: bytes) -> None:
        for at in range(0, max(len(ids), 1), FRAME_BYTES):
            part = ids[at : at + FRAME_BYTES]
            packed = self.compressor.compress(part)
            self.out.write(packed)
            self.entries.append((len(packed), len(part), checksum(part)))
        self.counts.append(len(ids) // 4)

    def name(self, keys: pa.Array) -> None:
        """Keys of the documents added since the last call."""
        self.keys.append(keys)

    def finish(self) -> None:
        """Write the directory and the seek table."""
        keys = pa.chunked_array(self.keys).combine_chunks()
        listed = pa.record_batch([keys, pa.array(self.counts, pa.int64())], names=["key", "n_tokens"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, listed.schema) as stream:
            stream.write_batch(listed)
        packed = zstandard.ZstdCompressor().compress(sink.getvalue().to_pybytes())
        self.out.write(struct.pack("<II", SKIPPED_MAGIC, len(packed)) + packed)
        entries = np.array([*self.entries, (len(packed) + 8, 0, checksum(b""))], ENTRY)
        footer = struct.pack("<IBI", len(entries), HAS_CHECKSUMS, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", SEEK_TABLE_MAGIC, entries.nbytes + len(footer)) + entries.tobytes() + footer)


def read_directory(source: pa.NativeFile) -> tuple[pa.RecordBatch, np.ndarray]:
    """The directory of a file and its seek table, without the entry of the directory."""
    end = source.size()
    source.seek(end - 9)
    count, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != FOOTER_MAGIC or flags != HAS_CHECKSUMS:
        raise ValueError("no seek table with checksums at the end of the file")
    table_start = end - 9 - count * ENTRY.itemsize
    source.seek(table_start)
    entries = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
    packed = int(entries["compressed"][-1]) - 8
    source.seek(table_start - 8 - packed)
    listed = zstandard.ZstdDecompressor().decompress(source.read(packed), max_output_size=1 << 31)
    with pa.ipc.open_stream(listed) as stream:
        return stream.read_next_batch(), entries[:-1]


def read_frames(source: pa.NativeFile, offset: int, sizes: Iterable[int], checksums: Iterable[int]) -> bytes:
    """One document's ids from its frames, which begin at `offset`; each must match its checksum."""
    source.seek(offset)
    parts = [zstandard.ZstdDecompressor().decompress(source.read(size), max_output_size=FRAME_BYTES) for size in sizes]
    if [checksum(part) for part in parts] != list(checksums):
        raise ValueError(f"damaged frame at byte {offset}")
    return b"".join(parts)


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> CachedEncoder:
    """One for each worker process, which keeps what it learned from task to task, but not from one call to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(SparkFiles.get(vocabulary))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return CachedEncoder(tokenizer)


def write_token_files(
    df: DataFrame, vocabulary_path: str, end_id: int, text: str = "text", key: str = "doc_id", folder: str | None = None
) -> DataFrame:
    """Encode all documents and write them in ascending order of `key`; return one row for each file.

    The rows are (part, file, documents, tokens), `part` in the order of the
    keys. `end_id` follows each document. Null keys come first, null texts count
    as empty, and rows with one key stand in the order of a digest of their
    texts; other columns are not read. An empty table gives no files.

    Tasks write files with names of their own, and the returned table, which
    Spark commits, lists those that count. So lost and repeated tasks do no
    harm. `folder` may be on any file system that Arrow opens.
    """
    spark = df.sparkSession
    folder = folder or run_dir(spark, "token_files")

    def save(prefix: str) -> None:
        with open(vocabulary_path, "rb") as source, open(f"{prefix}.json", "wb") as out:
            out.write(source.read())

    vocabulary, end = share_files(spark, save) + ".json", struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name, encoder = f"{part:06d}-{uuid.uuid4().hex}.ids.zst", _encoder(vocabulary)
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            writer = TokenFileWriter(out)
            for batch in (b for some in ([first], batches) for b in some):
                for at in range(0, batch.num_rows, ENCODED_TEXTS):
                    texts = batch.column("text").slice(at, ENCODED_TEXTS).to_pylist()
                    for ids in encoder.encode([t or "" for t in texts]):
                        writer.add(ids + end)
                writer.name(batch.column("key"))
            writer.finish()
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "file": [f"{folder}/{name}"], "documents": [len(writer.counts)], "tokens": [sum(writer.counts)]}
        )

    given = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("tie"))
    ordered = given.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")
    files = ordered.select("key", "text").mapInArrow(write, "part bigint, file string, documents bigint, tokens bigint")
    return write_and_read(files, "token_file_lists")


def list_documents(files: DataFrame, key_type: str = "bigint") -> DataFrame:
    """One row for each document: (key, start, n_tokens, file, offset, sizes, checksums).

    `start` counts the ids of all documents before it, over all files; the last
    four tell where its frames are. Reads only the ends of the files.
    """
    # One row for each file: the list is short, however many documents there are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    schema = f"key {key_type}, start bigint, n_tokens bigint, file string, offset bigint, sizes array<bigint>, checksums array<bigint>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            system, path = fs.FileSystem.from_uri(row["file"])
            with system.open_input_file(path) as source:
                listed, entries = read_directory(source)
            counts = listed.column("n_tokens").to_numpy()
            frames = np.maximum(-(-4 * counts // FRAME_BYTES), 1)
            ends = np.concatenate([[0], np.cumsum(frames)])
            offsets = np.concatenate([[0], np.cumsum(entries["compressed"], dtype=np.int64)])
            lists = lambda name: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(entries[name].astype(np.int64)))
            table = pa.table({
                "key": listed.column("key"),
                "start": row["start"] + np.cumsum(counts) - counts,
                "n_tokens": counts,
                "file": pa.repeat(row["file"], len(counts)),
                "offset": offsets[ends[:-1]],
                "sizes": lists("compressed"),
                "checksums": lists("checksum"),
            })
            yield from table.to_batches(max_chunksize=10_000)

    return placed.repartitionByRange(max(files.count(), 1), "part").mapInArrow(read, schema)


def read_documents(listed: DataFrame) -> DataFrame:
    """Add `ids`, a binary, to rows of `list_documents`: all of them, or those a reader wants.

    Only the frames of these documents are read and decompressed. A frame that
    does not match its checksum is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, name = None, None
        for batch in batches:
            done, found, held = 0, [], 0
            places = batch.select(["file", "offset", "sizes", "checksums"]).to_pylist()
            for n, place in enumerate(places, 1):
                if place["file"] != name:
                    if opened:
                        opened.close()
                    name = place["file"]
                    system, path = fs.FileSystem.from_uri(name)
                    opened = system.open_input_file(path)
                found.append(read_frames(opened, place["offset"], place["sizes"], place["checksums"]))
                held += len(found[-1])
                if held > OUTPUT_BYTES or n == len(places):
                    part = batch.slice(done, n - done)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], names=[*part.schema.names, "ids"])
                    done, found, held = n, [], 0
        if opened:
            opened.close()

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in listed.schema)
    return listed.mapInArrow(read, f"{columns}, ids binary")
