"""Document fingerprints (SimHash) and the search for near ones in permuted block tables.

Each run of ``TERM`` words is a term. Its hash votes on every bit of the
fingerprint, for 1 or for 0, with a weight that grows slowly with the term's
count in the text; the majority decides. The share of bits in which two
fingerprints differ tells the angle between the texts' weighted terms.

For the search a fingerprint is cut into more blocks than bits may differ, so
near fingerprints agree in some of the blocks. There is a table for each choice
of that many blocks, with those in front as its key; what shares a key is
compared in full.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.bytetext import LOWER, SPACE, mix, span_hashes, spans, text_blocks
from creditlens.sources.scratch import Scratch

BITS, TERM = 256, 2

#: Terms whose bits are counted at once.
STRIP = 1 << 14

PRINT = "array<long>"


def _votes(terms: np.ndarray) -> np.ndarray:
    """How many of the weighted votes on each bit are for 1, less those for 0."""
    terms, counts = np.unique(terms, return_counts=True)
    weights = (np.floor(np.log2(counts)) + 1).astype(np.float32)
    votes = np.zeros(BITS)
    for low in range(0, len(terms), STRIP):
        some = terms[low : low + STRIP]
        hashes = np.stack([mix(some + np.uint64(k * 0x9E3779B97F4A7C15 % 2**64)) for k in range(1, BITS // 64 + 1)], 1)
        bits = np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.float32)
        votes += weights[low : low + STRIP] @ (2 * bits - 1)
    return votes


def text_prints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text as 64-bit words. A text without words, or null, has no bit set."""
    out = np.zeros((len(texts), BITS // 64), np.int64)
    for first, end, data, offsets in text_blocks(texts):
        low = LOWER[data]
        starts, ends, before = spans(~SPACE[low], offsets)
        words = span_hashes(low, starts, ends)
        for i in range(end - first):
            terms = words[before[i] : before[i + 1]]
            if len(terms):
                for _ in range(min(TERM, len(terms)) - 1):
                    terms = mix(terms[:-1] * np.uint64(0x9E3779B97F4A7C15) + terms[1:])
                out[first + i] = np.packbits(_votes(terms) > 0).view(np.int64)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine of the texts' weighted terms; 1 for equal fingerprints, 0 for texts with nothing in common."""
    apart = np.bitwise_count((a ^ b).view(np.uint64)).sum(1)
    return np.maximum(0, np.cos(np.pi * apart / BITS))


def print_text(words: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.lower(F.array_join(F.transform(words, lambda w: F.lpad(F.hex(w), 16, "0")), ""))


def half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the following text's beginning."""
    kept = len(text) - len(text) // 2
    return text[:kept] + following[: len(text) // 2]


RESULT = f"id long, n_chars long, edited_sha256 string, print {PRINT}, edited_print {PRINT}, near_edited double, near_next double"


def _compared(ids: list, texts: list[str], prints: np.ndarray, next_texts: list[str], next_prints: np.ndarray) -> dict[str, list]:
    edited = [half_replaced(*pair) for pair in zip(texts, next_texts)]
    edited_prints = text_prints(pa.array(edited, pa.string()))
    return {
        "id": ids, "n_chars": [len(t) for t in texts], "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "print": list(prints), "edited_print": list(edited_prints), "near_edited": likeness(prints, edited_prints), "near_next": likeness(prints, next_prints),
    }


def compared_prints(documents: DataFrame, scratch: Scratch, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The fingerprint of each document beside that of its text half replaced by the next one's, and the next one's.

    The documents follow each other by falling id, the first one after the last;
    rows without an id come last, and rows that repeat one in the order of their
    texts' hash. A null text is an empty one. Texts are dealt out once, in order,
    and a task compares neighbours as they pass; the last document of a task and
    the first of the next one are compared afterwards.
    """
    rows = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    order = [F.col("id").desc_nulls_last(), F.xxhash64("text")]
    schema = f"{RESULT}, part long, end string, text string"
    arrow = pa.schema([
        ("id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("print", pa.list_(pa.int64())), ("edited_print", pa.list_(pa.int64())),
        ("near_edited", pa.float64()), ("near_next", pa.float64()), ("part", pa.int64()), ("end", pa.string()), ("text", pa.string()),
    ])

    def batch_of(columns: dict[str, list]) -> pa.RecordBatch:
        rows = len(columns["id"])
        return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * rows), f.type) for f in arrow], schema=arrow)

    def neighbours(batches):
        part, ids, texts, prints = TaskContext.get().partitionId(), [], [], np.zeros((0, BITS // 64), np.int64)
        end = lambda which, i: batch_of({"id": [ids[i]], "print": [prints[i]], "part": [part], "end": [which], "text": [texts[i]]})
        for batch in batches:
            for low, high, *_ in text_blocks(batch.column(1)):
                new = batch.column(1).slice(low, high - low)
                fresh = not ids
                ids, texts, prints = ids + batch.column(0).slice(low, high - low).to_pylist(), texts + new.to_pylist(), np.concatenate([prints, text_prints(new)])
                if fresh:
                    yield end("first", 0)
                if len(ids) > 1:
                    yield batch_of(_compared(ids[:-1], texts[:-1], prints[:-1], texts[1:], prints[1:]))
                ids, texts, prints = ids[-1:], texts[-1:], prints[-1:]
        if ids:
            yield end("last", 0)

    found = scratch.keep(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(neighbours, schema), "neighbours")
    ends = found.where("end is not null")
    # a number for each task of the pass above
    parts = [p for (p,) in ends.where("end = 'last'").select("part").sort("part").collect()]
    following = F.create_map(*[F.lit(p) for pair in zip(parts, parts[1:] + parts[:1]) for p in pair]) if parts else F.create_map().cast("map<long,long>")
    last = ends.where("end = 'last'").select("id", "text", "print", following[F.col("part")].alias("part"))
    first = ends.where("end = 'first'").select("part", F.col("text").alias("next_text"), F.col("print").alias("next_print"))

    def closing(batches):
        for batch in batches:
            ids, texts, prints, next_texts, next_prints = (batch.column(c).to_pylist() for c in ("id", "text", "print", "next_text", "next_print"))
            columns = _compared(ids, texts, np.array(prints), next_texts, np.array(next_prints))
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in list(arrow)[:7]], names=arrow.names[:7])

    closed = last.join(first, "part").drop("part").mapInArrow(closing, RESULT)
    return found.where("end is null").select(*arrow.names[:7]).unionAll(closed)


def near_prints(asked: DataFrame, known: DataFrame, radius: int = 7, blocks: int = 8, column: str = "print") -> DataFrame:
    """(print, n_near): for each distinct fingerprint asked for, the rows of ``known`` within ``radius`` differing bits, its own included.

    Equal fingerprints are searched once. Fingerprints without any bit set stand
    for texts without words and are near none.
    """
    width, agree = BITS // blocks, blocks - radius
    words = F.exists(column, lambda w: w != 0)
    asked = asked.where(words).select(F.col(column).alias("asked")).distinct()
    known = known.where(words).groupBy(F.col(column).alias("known")).agg(F.count(F.lit(1)).alias("copies"))
    tables = list(combinations(range(blocks), agree))

    def block(of: Column, i: int) -> Column:
        word = F.shiftrightunsigned(of[i * width // 64], i * width % 64)
        return word if width == 64 else word.bitwiseAND(F.lit(2**width - 1))

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(t).alias("table"), F.array(*[block(F.col(name), i) for i in table]).alias("key")) for t, table in enumerate(tables)]
        return rows.select("*", F.explode(F.array(*keys)).alias("at"))

    pairs = keyed(asked, "asked").join(keyed(known, "known"), "at")
    apart = sum((F.bit_count(F.col("asked")[i].bitwiseXOR(F.col("known")[i])) for i in range(BITS // 64)), F.lit(0))
    same = [F.when(block(F.col("asked"), i) == block(F.col("known"), i), F.lit(i)) for i in range(blocks)]
    # a pair may share several keys; it counts in the first table where it does
    first = F.slice(F.array_compact(F.array(*same)), 1, agree)
    here = F.array(*[F.array(*[F.lit(i) for i in table]) for table in tables])[F.col("at.table")]
    return pairs.where((apart <= radius) & (first == here)).groupBy(F.col("asked").alias(column)).agg(F.sum("copies").alias("n_near"))
