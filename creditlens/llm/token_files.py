"""Token ids of a corpus in bit-packed binary files, with random access.

An id takes as many bits as the largest id of the vocabulary needs. 64 ids fill
as many 64-bit words as an id has bits, and a block is a whole number of such
groups, so numpy packs and unpacks columns of ids by shifts. A file holds

    magic 8 bytes | bits, ids in a block: uint32 | documents, ids, blocks: uint64
    document ids: int64 each | end of each document in ids: uint64 each
    offset of each block in bytes: uint64 each | blocks

all little-endian. Documents lie in ascending id order across the files. A task
writes each file under a name of its own and reports it only when complete;
the table of reported files is the corpus, so retried tasks leave no trace in it.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.encoding import encoder

MAGIC = b"IDBLOCK1"
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 23


def pack_ids(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids at ``bits`` bits each as 64-bit words; the last group is filled with zeros."""
    groups = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(groups), bits), np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= groups[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - shift)
    return words.reshape(-1)


def unpack_ids(words: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed words."""
    words = words.reshape(-1, bits)
    ids = np.empty((len(words), 64), np.uint32)
    mask = np.uint64(2**bits - 1)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        part = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            part = part | words[:, word + 1] << np.uint64(64 - shift)
        ids[:, i] = part & mask
    return ids.reshape(-1)[:count]


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder by its URI, which Spark's shared folder always has."""
    if path.startswith(("/", "file:")):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_file(folder: str, documents: list[int], ends: np.ndarray, ids: np.ndarray, bits: int) -> str:
    system, root = file_system(folder)
    system.create_dir(root, recursive=True)
    name = f"{root}/{uuid.uuid4().hex}.ids"
    blocks = [pack_ids(ids[a : a + BLOCK_IDS], bits) for a in range(0, len(ids), BLOCK_IDS)]
    head = 16 + 24 + 8 * (2 * len(documents) + len(blocks))
    offsets = head + np.cumsum([0, *(b.nbytes for b in blocks)])[:-1]
    with system.open_output_stream(name) as out:
        out.write(MAGIC + np.array([bits, BLOCK_IDS], "<u4").tobytes())
        out.write(np.array([len(documents), len(ids), len(blocks)], "<u8").tobytes())
        out.write(np.array(documents, "<i8").tobytes() + np.asarray(ends, "<u8").tobytes() + offsets.astype("<u8").tobytes())
        for block in blocks:
            out.write(block.astype("<u8").tobytes())
    return name


class TokenFile:
    """Reads ids anywhere in one file; only the blocks that hold them are read."""

    def __init__(self, folder: str, name: str):
        self._in = file_system(folder)[0].open_input_file(name)
        if self._in.read(8) != MAGIC:
            raise ValueError(f"{name} is no token file")
        self.bits, self.block_ids = map(int, np.frombuffer(self._in.read(8), "<u4"))
        documents, self.n_ids, blocks = map(int, np.frombuffer(self._in.read(24), "<u8"))
        self.documents = np.frombuffer(self._in.read(8 * documents), "<i8")
        self.ends = np.frombuffer(self._in.read(8 * documents), "<u8").astype(np.int64)
        self._blocks = np.frombuffer(self._in.read(8 * blocks), "<u8")

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids start to end of the file."""
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, -(-end // self.block_ids)
        self._in.seek(int(self._blocks[first]))
        count = min(last * self.block_ids, self.n_ids) - first * self.block_ids
        words = np.frombuffer(self._in.read(8 * self.bits * -(-count // 64)), "<u8").astype(np.uint64)
        return unpack_ids(words, self.bits, count)[start - first * self.block_ids : end - first * self.block_ids]

    def close(self) -> None:
        self._in.close()


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encodes every text, appends ``end_id`` and writes all ids to files in ascending id order.

    Returns a row for each file: part, number (their order), path, n_documents,
    n_ids. The rows are computed when read, so write them before reading them
    twice. A null text is an empty one. Rows without an id are left out, as
    nothing could find them again; rows that repeat an id are all written.
    """

    def write(batches):
        part, number = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer)
        bits = max(1, int(max(encode.tokenizer.get_vocab_size() - 1, end_id)).bit_length())
        names, runs, sizes = [], [], []

        def flush():
            path = write_file(folder, names, np.cumsum(sizes), np.concatenate(runs), bits)
            return pa.RecordBatch.from_pydict(
                {"part": [part], "number": [number], "path": [path], "n_documents": [len(names)], "n_ids": [int(sum(sizes))]}, schema
            )

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, end, ids, bounds in encode.encode(batch.column(1)):
                runs.append(np.insert(ids, bounds[1:], end_id).astype(np.uint32))
                sizes += (np.diff(bounds) + 1).tolist()
                names += keys[first:end]
                if sum(map(len, runs)) >= FILE_IDS:
                    yield flush()
                    names, runs, sizes, number = [], [], [], number + 1
        if names:
            yield flush()
        encode.forget()

    schema = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("path", pa.string()), ("n_documents", pa.int64()), ("n_ids", pa.int64())])
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    # the text's hash deals out the rows of an id that repeats very often
    ordered = texts.withColumn("mark", F.xxhash64("text")).repartitionByRange("id", "mark").sortWithinPartitions("id", "mark")
    return ordered.select("id", "text").mapInArrow(write, "part long, number long, path string, n_documents long, n_ids long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document, from its file: doc_id, start (ids before it in the corpus), n_tokens, ids_crc32."""

    def read(frames):
        for frame in frames:
            for path, before in zip(frame["path"], frame["before"]):
                tokens = TokenFile(folder, path)
                starts = np.concatenate([[0], tokens.ends[:-1]])
                low = 0
                while low < len(starts):
                    high = max(low + 1, int(np.searchsorted(tokens.ends, starts[low] + 4 * BLOCK_IDS, "right")))
                    ids = tokens.read(int(starts[low]), int(tokens.ends[high - 1])).astype("<u4")
                    yield pd.DataFrame({
                        "doc_id": tokens.documents[low:high],
                        "start": before + starts[low:high],
                        "n_tokens": tokens.ends[low:high] - starts[low:high],
                        "ids_crc32": [zlib.crc32(ids[a - starts[low] : b - starts[low]]) for a, b in zip(starts[low:high], tokens.ends[low:high])],
                    })
                    low = high
                tokens.close()

    # one row a file, of about 8 million ids each
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count())).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
