"""Nearly identical applications that were decided differently."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditlens.functions import clean_text, nan_to_null

DAYS_APART = 90
ALIKE = ["loan_grade", "loan_intent", "cb_person_default_on_file"]
AMOUNTS = ["person_income", "loan_amnt"]

_CELL_DAYS = 2 * DAYS_APART + 1
_BLOCK = 1024  # approved profiles held against the declined ones at once
_ROWS = 8192  # declined profiles at once


def _packed(members: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of bits, in whole 64-bit words."""
    members = np.pad(members, ((0, 0), (0, -members.shape[1] % 64)))
    return np.packbits(members, axis=1, bitorder="little").view("<u8")


class _Sets:
    """Sets of a block's profiles, one bit each: for every position in the order of some value, those before it."""

    def __init__(self, values: np.ndarray):
        order = np.argsort(values, kind="stable")
        self.values = values[order]
        self.before = _packed(np.argsort(order) < np.arange(len(order) + 1)[:, None])

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The profiles with a value from low to high, both included."""
        return self.before[np.searchsorted(self.values, high, "right")] ^ self.before[np.searchsorted(self.values, low)]


def _edge(own: np.ndarray, share: float, outwards: float) -> np.ndarray:
    """The farthest number from each value that differs by at most a tenth of it, as the comparison itself rounds."""
    edge = own * share
    for _ in range(3):
        edge = np.nextafter(edge, outwards)
    for _ in range(6):
        edge = np.where(np.abs(edge - own) * 10 <= own, edge, np.nextafter(edge, own))
    return edge


def _first(found: np.ndarray) -> np.ndarray:
    """Position of the first bit in each row, -1 without any."""
    word = np.argmax(found != 0, axis=1)
    bits = found[np.arange(len(found)), word]
    return np.where(bits != 0, word * 64 + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1)), -1)


def _last(found: np.ndarray) -> np.ndarray:
    """Position of the last bit in each row, -1 without any."""
    word = found.shape[1] - 1 - np.argmax(found[:, ::-1] != 0, axis=1)
    bits = found[np.arange(len(found)), word]
    for step in (1, 2, 4, 8, 16, 32):
        bits = bits | (bits >> np.uint64(step))
    return np.where(bits != 0, word * 64 + np.bitwise_count(bits).astype(np.int64) - 1, -1)


class _Block:
    """Approved profiles in order of income, amount and id, to be counted for many declined ones at once."""

    def __init__(self, approved: dict[str, np.ndarray]):
        self.income, self.amount = (approved[c] for c in AMOUNTS)
        self.ids = approved["first_id"]
        self.sets = {c: _Sets(approved[c]) for c in ("day", *AMOUNTS, "person_age")}
        self.weights = _packed((approved["n"] >> np.arange(int(approved["n"].max()).bit_length())[:, None]) & 1 == 1)
        self.places = self.income + 1j * self.amount  # complex numbers compare by income, then by amount
        self.before = _Sets(np.arange(len(self.ids))).before

    def count(self, found: np.ndarray) -> np.ndarray:
        """How many applications the profiles of each row stand for."""
        return sum(np.bitwise_count(found & bit).sum(axis=1, dtype=np.int64) << i for i, bit in enumerate(self.weights))

    def alike(self, own: dict[str, np.ndarray]) -> np.ndarray:
        found = self.sets["day"].between(own["day"] - DAYS_APART, own["day"] + DAYS_APART)
        for c in AMOUNTS:
            found &= self.sets[c].between(own[f"{c}_low"], own[f"{c}_high"])
        return found

    def older(self, own: dict[str, np.ndarray]) -> np.ndarray:
        return self.sets["person_age"].between(np.nextafter(own["person_age"], np.inf), np.full(len(own["day"]), np.inf))

    def _beside(self, found: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first profile of each row from a place on, and the last before it."""
        before = self.before[np.searchsorted(self.places, place)]
        return _first(found & ~before), _last(found & before)

    def closest(self, found: np.ndarray, own: dict[str, np.ndarray]) -> list[np.ndarray]:
        """Distance in income, distance in amount and id of the closest profile in each row; no row is empty."""
        income, amount = (own[c] for c in AMOUNTS)
        options = []
        for near in self._beside(found, income + 0j):  # the next income above and below, then the next amounts there
            above, below = self._beside(found, self.income[near] + 1j * amount)
            below, _ = self._beside(found, self.places[below])  # of equal ones, the smallest id
            for option in (above, below):
                there = (near >= 0) & (option >= 0) & (self.income[option] == self.income[near])
                options.append([np.where(there, np.abs(self.income[option] - income), np.inf), np.abs(self.amount[option] - amount), self.ids[option]])
        return _least([np.stack(c) for c in zip(*options)])


def _least(options: list[np.ndarray]) -> list[np.ndarray]:
    """Of several rows of options, the least in each column, compared by the first array, then by the next ones."""
    best = np.lexsort(options[::-1], axis=0)[:1]
    return [np.take_along_axis(o, best, axis=0)[0] for o in options]


PROFILE = {**{c: pa.string() for c in ALIKE}, "day": pa.int32(), **{c: pa.float64() for c in AMOUNTS}, "person_age": pa.float64()}
FOUND = {"matches": pa.int64(), "older_matches": pa.int64(), **{f"{c}_distance": pa.float64() for c in AMOUNTS}, "first_id": pa.int64()}


def _compared(approved: pa.Table, declined: pa.Table) -> pa.Table:
    """The declined profiles with what was found for them among the approved ones."""
    if not (len(approved) and len(declined)):
        return pa.schema(PROFILE | FOUND).empty_table()
    approved, declined = approved.sort_by([(c, "ascending") for c in (*AMOUNTS, "first_id")]), declined.select(list(PROFILE)).sort_by(AMOUNTS[0])
    numbers = lambda table, names: {c: table[c].to_numpy() for c in names}
    others, own = numbers(approved, ["day", *AMOUNTS, "person_age", "n", "first_id"]), numbers(declined, ["day", *AMOUNTS, "person_age"])
    for c in AMOUNTS:
        own[f"{c}_low"], own[f"{c}_high"] = _edge(own[c], 0.9, -np.inf), _edge(own[c], 1.1, np.inf)
    out = [np.zeros(len(declined), np.int64), np.zeros(len(declined), np.int64), *[np.full(len(declined), np.inf) for _ in AMOUNTS], np.zeros(len(declined), np.int64)]
    income = own[AMOUNTS[0]]
    for start in range(0, len(approved), _BLOCK):
        block = _Block({c: v[start : start + _BLOCK] for c, v in others.items()})
        # a little wider than a tenth; the sets hold the exact limits
        first, last = np.searchsorted(income, block.income[0] / 1.1001), np.searchsorted(income, block.income[-1] / 0.8999, "right")
        for at in range(first, last, _ROWS):
            rows = np.arange(at, min(at + _ROWS, last))
            found = block.alike({c: v[rows] for c, v in own.items()})
            some = found.any(axis=1)
            rows, found = rows[some], found[some]
            these = {c: v[rows] for c, v in own.items()}
            out[0][rows] += block.count(found)
            out[1][rows] += block.count(found & block.older(these))
            # profiles that have a match nearer than the whole block keep it
            near = np.maximum(block.income[0] - income[rows], income[rows] - block.income[-1]) <= out[2][rows]
            rows, found, these = rows[near], found[near], {c: v[near] for c, v in these.items()}
            best = _least([np.stack(pair) for pair in zip([o[rows] for o in out[2:]], block.closest(found, these))])
            for o, values in zip(out[2:], best):
                o[rows] = values
    for name, values in zip(FOUND, out):
        declined = declined.append_column(name, pa.array(values))
    return declined.filter(pa.array(out[0] > 0))


def matched_decisions(decided: DataFrame) -> DataFrame:
    """Per declined application: how many alike were approved, how many of those applicants were older, and the closest.

    ``decided`` holds one row per application with its final decision. Alike are
    applications of equal grade, purpose and earlier default, at most 90 days
    apart, whose income and amount each differ by at most a tenth of the declined
    one's. A missing, infinite or negative figure is like no other.

    Applications that agree in all these values and in age are counted as one
    profile, so repeated values add no work. Approved profiles lie in one cell of
    dates; declined ones look into the one or two cells that their limits touch.
    There, sets of bits find and count the matches of a profile, so that no pair
    of applications is ever written down.
    """
    ok = F.lit(True)
    for c in AMOUNTS:
        ok = ok & F.col(c).between(0, 1e300)
    profile = list(PROFILE)
    rows = decided.select(
        "application_id", "final_decision", F.col("person_age").cast("double").alias("person_age"), F.unix_date("application_date").alias("day"),
        *[clean_text(c).alias(c) for c in ALIKE], *[nan_to_null(F.col(c).cast("double")).alias(c) for c in AMOUNTS],
    )
    usable = rows.where(ok).na.drop(subset=[*ALIKE, "day"])
    approved = usable.where("final_decision = 'APPROVED'").groupBy(*profile).agg(F.count(F.lit(1)).alias("n"), F.min("application_id").cast("long").alias("first_id"))
    approved = approved.withColumn("cell", F.floor(F.col("day") / _CELL_DAYS))
    declined = usable.where("final_decision = 'DECLINED'").select(*profile).distinct()
    cell = lambda days: F.floor((F.col("day") + days) / _CELL_DAYS)
    looking = declined.withColumn("cell", F.explode(F.sequence(cell(-DAYS_APART), cell(DAYS_APART))))
    schema = from_arrow_schema(pa.schema(PROFILE | FOUND))
    by_cell = [*ALIKE, "cell"]
    pairs = approved.groupBy(*by_cell).cogroup(looking.groupBy(*by_cell)).applyInArrow(_compared, schema)
    found = pairs.groupBy(*profile).agg(
        F.sum("matches").alias("matches"), F.sum("older_matches").alias("older_matches"),
        F.min(F.struct(*[f"{c}_distance" for c in AMOUNTS], "first_id")).alias("closest"),
    )
    rows, found = rows.where("final_decision = 'DECLINED'").alias("r"), found.alias("f")
    same = F.lit(True)
    for c in profile:
        same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}"))
    none = F.lit(0).cast("bigint")
    return rows.join(found, same, "left").select(
        F.col("r.application_id").cast("bigint").alias("application_id"), F.coalesce("matches", none).alias("matches"),
        F.coalesce("older_matches", none).alias("older_matches"), F.col("closest.first_id").cast("bigint").alias("closest_id"),
    )
