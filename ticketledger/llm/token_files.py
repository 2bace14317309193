"""Token ids in seekable binary files: one compressed frame per document.

Each file is a run of independent zstandard frames in document order.  A seek table at its
end gives every frame's sizes and checksum, so a reader fetches and decompresses only the
documents it wants.  Layout and checksums follow the public zstandard seekable format, so
any zstandard reader can also unpack a whole file.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.llm.shared_files import open_file, write_file
from ticketledger.llm.tables import written

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
CACHED_WORDS = 600_000
ROWS_AT_ONCE = 200


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def seek_table(entries: list[tuple[int, int, int]]) -> bytes:
    """The closing frame of a file: (packed size, size, checksum) of each frame, then the footer."""
    table = np.array(entries, ENTRY).tobytes() + FOOTER.pack(len(entries), CHECKSUM_FLAG, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table


class FrameReader:
    """Random access to the frames of one file."""

    def __init__(self, path: str) -> None:
        self.file = open_file(path)
        end = self.file.size() - FOOTER.size
        count, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, end))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        self.entries = np.frombuffer(self.file.read_at(count * ENTRY.itemsize, end - count * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.unpack = zstandard.ZstdDecompressor().decompress

    def __getitem__(self, frame: int) -> bytes:
        """The content of one frame; raises ValueError if it is damaged."""
        packed = self.file.read_at(int(self.entries["packed"][frame]), int(self.starts[frame]))
        try:
            data = self.unpack(packed, max_output_size=int(self.entries["size"][frame]) or 1)
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {frame} is damaged") from error
        if _checksum(data) != self.entries["checksum"][frame]:
            raise ValueError(f"frame {frame} is damaged")
        return data


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins text across white space, word by word."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list({word for words in split for word in words if word not in self.words})
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.words[word] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, so that they share the words it knows."""
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write every document's ids and ``end_id`` to files in ``folder``; return their index.

    Documents are range-sorted by ``key`` (null first), one file per partition.  The index has
    per document its ``key``, ``file``, ``frame``, ``n_tokens`` and ``start``, the number of ids
    in all documents before it.  A null text is empty; repeated keys are documents of their own.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pack = _tokenizer(definition.value), zstandard.ZstdCompressor(level=1).compress
        keys, counts, entries, frames = [], [], [], []
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                keys.append(batch.column(0))
                for ids in tokenizer.encode([text or "" for text in batch.column(1).to_pylist()]):
                    data = ids + end
                    frames.append(pack(data))
                    entries.append((len(frames[-1]), len(data), _checksum(data)))
                    counts.append(len(data) // 4)
        if not entries:
            return
        part = TaskContext.get().partitionId()
        file = write_file(folder, f"tokens-{part:05d}", [*frames, seek_table(entries)])
        count = len(entries)
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays(keys), pa.array([file] * count), pa.array([part] * count, pa.int32()), pa.array(range(count), pa.int32()),
                pa.array(np.cumsum(counts) - counts, pa.int64()), pa.array(counts, pa.int64()),
            ],
            ["key", "file", "part", "frame", "first", "n_tokens"],
        )

    ordered = docs.select(docs[key].alias("key"), docs[text].alias("text")).repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
    kind = ordered.schema["key"].dataType.simpleString()
    index = written(ordered.mapInArrow(write, f"key {kind}, file string, part int, frame int, first long, n_tokens long"), "token-index")
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")
    starts = sizes.select("part", before.alias("part_start"))
    return index.join(F.broadcast(starts), "part").select(
        F.col("key").alias(key), "file", "frame", (F.col("part_start") + F.col("first")).alias("start"), "n_tokens"
    )


def read_tokens(wanted: DataFrame) -> DataFrame:
    """Rows of an index, with each document's ids as ``tokens``: packed little-endian 32-bit integers.

    Only the frames of these rows are read and decompressed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, found = whole.slice(at, ROWS_AT_ONCE), []
                for file, frame in zip(batch.column("file").to_pylist(), batch.column("frame").to_pylist()):
                    if file != path:
                        path, reader = file, FrameReader(file)
                    found.append(reader[frame])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "tokens"])

    schema = ", ".join([*(f"`{field.name}` {field.dataType.simpleString()}" for field in wanted.schema), "tokens binary"])
    return wanted.mapInArrow(read, schema)
