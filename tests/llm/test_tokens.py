"""Token files and packed windows hold exactly what the tokenizers library encodes."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditlens.llm.token_files import TokenFile, pack_ids, read_token_files, unpack_ids, write_token_files
from creditlens.llm.windows import even_parts, pack_documents
from creditlens.sources.scratch import Scratch

TEXTS = [
    "Plain words, 12 of them; it's well-known.", "", None, "  leading\n\n and trailing \t ", "naïve façade ÆØ× ÷ 東京 🙂 don't <|endoftext|> x",
    "a" * 5000, "a b " * 20_000, "é" * 300, "same", "same", "\u00a0odd\u2003spaces\u0085here\x1c.", "1,234.5%  A'S 'll\r\n",
]
ROWS = [(i * 3 % 11, t) for i, t in enumerate(TEXTS)]


def encoded(name: str, end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id] for t in TEXTS]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_bits_round_trip():
    draw = np.random.default_rng(1)
    for bits in (1, 7, 16, 17, 31, 32):
        for n in (0, 1, 64, 65, 1000):
            ids = draw.integers(0, 2**bits, n, np.uint64).astype(np.uint32)
            assert (unpack_ids(pack_ids(ids, bits), bits, n) == ids).all()


def test_files_hold_all_ids_in_order(spark):
    documents = spark.createDataFrame([(*r, 0) for r in ROWS] + [(None, "no id", 0)], "doc_id long, text string, start int")
    ids = encoded("byte_bpe_50k.json", 0)
    with Scratch(spark, "test") as scratch:
        folder = scratch.path("files")
        files = scratch.keep(write_token_files(documents, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), "list")
        got = sorted(read_token_files(files, folder).collect(), key=lambda r: r.start)
        whole = TokenFile(folder, max(files.collect(), key=lambda r: r.n_ids).path)
        assert (whole.read(70, 90) == whole.read(0, whole.n_ids)[70:90]).all()
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in got)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted((d, len(i), crc(i)) for (d, _), i in zip(ROWS, ids))


def test_windows_hold_each_id_once(spark):
    ids, capacity = encoded("word_bpe_49k.json", 1), 64
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    pieces = pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity, with_ids=True).collect()
    windows: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0) and p.ids == ids[p.doc_id][p.start : p.start + p.length]
        assert p.ids_crc32 == crc(p.ids) and p.doc_tokens == len(ids[p.doc_id])
        windows[p.sequence_id] = p.offset + p.length
    assert max(windows.values()) <= capacity
    for i, own in enumerate(ids):
        assert sum((p.ids for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == i), []) == own


@pytest.mark.parametrize("parts", [2, 7, 40])
def test_parts_are_nearly_equal(parts):
    draw = random.Random(parts)
    sizes = np.array([draw.randrange(1, 2048) for _ in range(parts * 8)])
    sums = np.bincount(even_parts(sizes, parts), sizes, parts)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() < 200
