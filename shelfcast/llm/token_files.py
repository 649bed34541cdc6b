"""Token ids of a corpus in compressed files that can be read document by document.

A file is a plain Zstandard stream in the seekable format, so any Zstandard tool unpacks it:

* independent frames of ``FRAME_IDS`` little-endian unsigned 32-bit ids, documents one after another in ascending doc_id;
* a skippable frame with the doc_id and number of ids of each document;
* a trailing seek table with the packed and unpacked size of every frame and a checksum of its contents.

A reader finds a document's place in the index, the frames that hold it in the seek table, and unpacks only those.

Ranges of doc_id are tokenized and packed side by side.  Files are written by Spark's own writer and committed with it, so
they go wherever Spark can write, and a lost executor or a repeated task leaves no partial file behind.
"""

from __future__ import annotations

import array
import json
import os
import re
import string
import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.textops import pick, small_batches
from shelfcast.session import cut_lineage, join_path, scratch_path, ship_by_value

#: Ids in a frame, packed bytes in a file, and words whose ids a worker remembers.
FRAME_IDS, FILE_BYTES, WORDS = 1 << 16, 16 << 20, 1_000_000
#: Id that ends each document.
END_ID = 2
#: Skippable frames: of the index, and of the seek table with its descriptor (checksums present) and closing number.
INDEX_MAGIC, TABLE_MAGIC, CHECKSUMS, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x80, 0x8F92EAB1
#: White space as tokenizers see it.
SPACE = "\t-\r \x85\xa0  -     　"
#: Signs that are never joined with letters before them; an apostrophe may be.
SIGNS = string.punctuation.replace("'", "")

ship_by_value(__name__)


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes as they are, the others from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: 256 + i for i, b in enumerate(others)}


class Words(dict):
    """Ids of words, as bytes, each found when it is first asked for."""

    letters = _byte_letters()

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: str) -> bytes:
        head = word.rstrip(SIGNS)
        body = head[1:] if head[:1] == " " else head
        if not body.isalpha() or max(body) >= "\u0250":
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif head != word:
            # Letters and the signs after them are never joined.
            self[word] = both = self[head] + self[word[len(head):]]
            return both
        else:
            # A run of Latin letters is one piece, which needs no splitting rules.
            ids = [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]
        self[word] = found = array.array("I", ids).tobytes()
        return found


class Encoder:
    """Ids of whole texts, as bytes.

    A byte-level tokenizer never joins a word with the white space that follows it.  Its texts are taken word by word, each
    with the space before it, and a word is tokenized once.  Texts of other tokenizers are taken whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known, rules = Words(self.tokenizer), json.loads(self.tokenizer.to_str())
        split, model = rules["pre_tokenizer"] or {}, rules["model"]
        self.apart = (rules["normalizer"], rules["post_processor"], split.get("type"), split.get("add_prefix_space"), split.get("use_regex"),
                      model.get("type", "BPE"), model.get("dropout"), model.get("continuing_subword_prefix"), model.get("end_of_word_suffix")) == (
                          None, None, "ByteLevel", False, True, "BPE", None, None, None)
        self.words = re.compile(f"[{SPACE}]*+[^{SPACE}]+|[{SPACE}]+").findall

    def __call__(self, texts: Sequence[str | None]) -> list[bytes]:
        if not self.apart:
            found = self.tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)
            return [array.array("I", f.ids).tobytes() for f in found]
        if len(self.known) > WORDS:
            self.known.clear()
        return [b"".join(map(self.known.__getitem__, self.words(text or ""))) for text in texts]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once a worker."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


class Packer:
    """Builds one file after another from documents in order."""

    def __init__(self):
        self.packer, self.open = zstandard.ZstdCompressor(3, write_checksum=True), bytearray()
        self._next()

    def _next(self) -> None:
        self.frames, self.table, self.size, self.index = [], [], 0, []

    def _frame(self, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.frames.append(frame)
        self.size += len(frame)
        self.table.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: bytes) -> bytes | None:
        """Take a document; returns the file that it completes."""
        self.index.append((doc_id, len(ids) // 4))
        self.open += ids
        whole = len(self.open) // (4 * FRAME_IDS) * 4 * FRAME_IDS
        for start in range(0, whole, 4 * FRAME_IDS):
            self._frame(bytes(self.open[start:start + 4 * FRAME_IDS]))
        del self.open[:whole]
        return self.close() if self.size >= FILE_BYTES else None

    def close(self) -> bytes | None:
        """The file of all documents since the last one, if any."""
        if not self.index:
            return None
        if self.open:
            self._frame(bytes(self.open))
            self.open.clear()
        index = self.packer.compress(json.dumps(list(zip(*self.index))).encode())
        self.frames.append(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        self.table.append((len(self.frames[-1]), 0, 0))
        entries = b"".join(struct.pack("<III", *row) for row in self.table)
        foot = struct.pack("<IBI", len(self.table), CHECKSUMS, SEEKABLE_MAGIC)
        out = b"".join([*self.frames, struct.pack("<II", TABLE_MAGIC, len(entries) + len(foot)), entries, foot])
        self._next()
        return out


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, data: bytes):
        self.data = memoryview(data)
        count, flags, magic = struct.unpack("<IBI", self.data[-9:])
        if (flags, magic) != (CHECKSUMS, SEEKABLE_MAGIC):
            raise ValueError("no seek table with checksums at the end of the file")
        self.table = np.frombuffer(self.data[-9 - 12 * count:-9], "<u4").reshape(count, 3).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0])])
        at = int(self.starts[-2])
        self.doc_ids, self.sizes = json.loads(zstandard.decompress(self.data[at + 8:int(self.starts[-1])]))
        self.firsts = np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64)
        self._held: tuple[int, bytes] = (-1, b"")

    def _frame(self, i: int) -> bytes:
        if self._held[0] != i:
            ids = zstandard.decompress(self.data[int(self.starts[i]):int(self.starts[i + 1])])
            if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.table[i, 2]:
                raise ValueError(f"frame {i} does not match its checksum")
            self._held = i, ids
        return self._held[1]

    def ids(self, place: int) -> bytes:
        """Ids of the document at ``place``; only the frames that hold it are unpacked."""
        start, end = 4 * int(self.firsts[place]), 4 * int(self.firsts[place + 1])
        frame, parts = 4 * FRAME_IDS, []
        for i in range(start // frame, -(-end // frame)):
            parts.append(self._frame(i)[max(start - i * frame, 0):end - i * frame])
        return b"".join(parts)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of every whole text of ``docs`` (doc_id, text), each closed by ``end_id``, as files in the new folder ``path``.

    Files and the documents in them ascend by doc_id, null first; rows of one id keep together in any order.  A null text
    counts as empty, and an empty table gives a folder without documents.  Other columns are ignored.
    """
    end = struct.pack("<I", end_id)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer), Packer()
        for batch in small_batches(batches, 1):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist()), strict=True):
                yield from _file(packer.add(doc_id, ids + end))
        yield from _file(packer.close())

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    files = pick(docs, "doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, "value binary")
    # The text writer puts each row's bytes into a file of its own and ends it with the separator, here the last byte of every file.
    files.select(F.col("value").cast("string")).write.options(maxRecordsPerFile=1, lineSep="\x8f", encoding="ISO-8859-1").text(path)


def _file(data: bytes | None) -> Iterator[pa.RecordBatch]:
    if data:
        yield pa.RecordBatch.from_arrays([pa.array([data[:-1]], pa.binary())], names=["value"])


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """(part, piece, content) of the files in a folder; both numbers together order them."""
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    number = [F.regexp_extract("path", r"part-(\d+)-[^/]*-c(\d+)[^/]*$", i).cast("int") for i in (1, 2)]
    return files.select(number[0].alias("part"), number[1].alias("piece"), "content")


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """(doc_id, ids) of the documents in a folder, or of those listed; no other document is unpacked."""
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for batch in batches for c in batch.column("content")):
            file = TokenFile(content.as_buffer())
            for place, doc_id in enumerate(file.doc_ids):
                if wanted is None or doc_id in wanted:
                    ids = np.frombuffer(file.ids(place), "<u4").astype(np.int32)
                    yield pa.RecordBatch.from_pydict({"doc_id": pa.array([doc_id], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int32()))})

    return stored_files(spark, path).mapInArrow(read, "doc_id long, ids array<int>")


def stored_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, piece, content in (row for batch in batches for row in zip(*batch.columns)):
            file = TokenFile(content.as_buffer())
            n = len(file.doc_ids)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part.as_py()] * n, pa.int32()), "piece": pa.array([piece.as_py()] * n, pa.int32()),
                "doc_id": pa.array(file.doc_ids, pa.int64()), "first": pa.array(file.firsts[:-1]), "n_tokens": pa.array(file.sizes, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(file.ids(i)) for i in range(n)], pa.int64())})

    found = cut_lineage(stored_files(spark, path).mapInArrow(
        read, "part int, piece int, doc_id long, first long, n_tokens long, ids_crc32 long"))
    files = found.groupBy("part", "piece").agg(F.sum("n_tokens").alias("n"))
    # One row a file.
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return found.join(offsets, ["part", "piece"]).select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize all documents into files in the scratch folder and return what these hold.

    ``tokenizer`` is a tokenizer file; unless given it is the byte-level one in the folder that ``TOKENIZER_DIR`` names.
    """
    path = scratch_path(spark, "token-files")
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    write_token_files(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return stored_digests(spark, path)
