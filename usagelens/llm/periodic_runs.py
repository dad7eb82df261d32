"""Find stretches of text that repeat with a fixed period, and keep one copy of each.

A run is a stretch of words in which words ``q`` apart are equal, at least
three periods and ``MIN_WORDS`` long, that no neighbouring word extends. Its
period is found by block convolution: at the scale of ``size`` words a text is
cut into blocks, and each block is laid over the words that follow it at every
distance from ``size`` to ``2 * size - 1``. The sum of squared differences of
word numbers, a convolution, is zero where the block occurs again. A
number-theoretic transform gives that sum exactly, modulo a prime. Any run with
a period in that range holds a block and its next occurrence, so doubling the
scale from eight words up finds every period. Distances with a zero are then
compared word by word over the whole text, which gives the exact ends of runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_PERIODS = 24, 3
FIRST_SCALE = 8

# 3 * 2^30 + 1 is a prime with roots of unity for up to 2^30 points; 5 generates all of them.
PRIME, GENERATOR = np.uint64(3 * 2**30 + 1), 5

CHUNK_BYTES = 1 << 20
POINTS_AT_ONCE = 1 << 15

RUNS_TYPE = pa.struct(
    [
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("text", pa.string()),
    ]
)


def _sum(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    total = one + other
    return np.minimum(total, total - PRIME)  # a negative difference wraps to a large number


def _product(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    total = one * other
    return total - total // PRIME * PRIME


def _powers(points: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity for ``points`` points, as a column."""
    root = pow(GENERATOR, (int(PRIME) - 1) // points, int(PRIME))
    root = pow(root, -1, int(PRIME)) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < points // 2:
        powers = np.concatenate([powers, _product(powers, np.uint64(pow(root, len(powers), int(PRIME))))])
    return powers[:, None]


def transform(values: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each column; frequencies come in bit-reversed order."""
    points, columns = values.shape
    half = points // 2
    while half:
        low, high = values.reshape(-1, 2, half, columns).swapaxes(0, 1)
        turned = _product(_sum(low, PRIME - high), _powers(2 * half, inverse=False))
        values = np.stack([_sum(low, high), turned], axis=1)
        half //= 2
    return values.reshape(points, columns)


def transform_back(values: np.ndarray) -> np.ndarray:
    """The columns whose transform, in bit-reversed order, is ``values``."""
    points, columns = values.shape
    half = 1
    while half < points:
        low, high = values.reshape(-1, 2, half, columns).swapaxes(0, 1)
        high = _product(high, _powers(2 * half, inverse=True))
        values = np.stack([_sum(low, high), _sum(low, PRIME - high)], axis=1)
        half *= 2
    return _product(values.reshape(points, columns), np.uint64(pow(points, -1, int(PRIME))))


def _opposite(points: int) -> np.ndarray:
    """In bit-reversed order, the place of each frequency's negative."""
    order = np.zeros(1, np.int64)
    while len(order) < points:
        order = np.concatenate([2 * order, 2 * order + 1])
    return order[-order % points]


def repeated_blocks(numbers: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, distance) of blocks of ``size`` words that occur again ``size`` to ``2 * size - 1`` words on.

    At the first scale shorter distances count too. A start is a multiple of
    ``size``. Occurrences are never missed; a rare one may be false.
    """
    blocks = -(-len(numbers) // size)
    values = np.zeros((blocks + 2) * size, np.uint64)
    values[: len(numbers)] = numbers & 0xFFFF
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * values)])
    opposite, shift = _opposite(2 * size), np.arange(size)[:, None]
    at_once = max(1, POINTS_AT_ONCE // (2 * size))
    for first in range(0, blocks, at_once):
        count = min(at_once, blocks - first)
        padded = np.zeros((2 * size, count + 2), np.uint64)
        padded[:size] = values[first * size : (first + count + 2) * size].reshape(-1, size).T
        found = transform(padded)
        block = found[opposite, :count]
        start = (first + np.arange(count)) * size
        own = squares[start + size] - squares[start]
        for behind in (0, 1) if size == FIRST_SCALE else (1,):
            # The next ``2 * size`` words are two blocks, the second moved by half of all
            # points: that turns the sign of odd frequencies, which stand in the lower half.
            near, far = found[:, behind : behind + count], found[:, behind + 1 : behind + 1 + count]
            window = np.concatenate([_sum(near[:size], far[:size]), _sum(near[size:], PRIME - far[size:])])
            product = transform_back(_product(block, window))[:size]
            other = start + behind * size + shift
            inside = other + size <= len(numbers)
            other = np.where(inside, other, 0)
            sums = own + squares[other + size] - squares[other]
            distance, at = np.nonzero(inside & (sums % PRIME == _sum(product, product)))
            distance += behind * size
            yield start[at[distance > 0]], distance[distance > 0]


def periodic_stretches(numbers: np.ndarray, period: int) -> list[tuple[int, int]]:
    """(start, end) of the longest stretches with this period that are long enough for a run."""
    equal = np.zeros(len(numbers) - period + 2, np.int8)
    equal[1:-1] = numbers[period:] == numbers[:-period]
    turns = np.flatnonzero(np.diff(equal))
    starts, ends = turns[::2], turns[1::2] + period
    enough = ends - starts >= max(MIN_WORDS, MIN_PERIODS * period)
    return list(zip(starts[enough].tolist(), ends[enough].tolist()))


def find_runs(numbers: np.ndarray, lengths: np.ndarray) -> dict[tuple[int, int], int]:
    """The period of each run, by (start, end), in texts that follow each other.

    ``numbers`` stands for the words, text after text; ``lengths`` counts the
    words of each text.
    """
    periods: dict[tuple[int, int], int] = {}
    ends = np.cumsum(lengths)
    # A word of its own after each text keeps runs from crossing into the next.
    spaced = np.insert(numbers, ends, numbers.max(initial=0) + 1 + np.arange(len(lengths)))
    row = np.repeat(np.arange(len(lengths)), lengths + 1)
    place = np.arange(len(spaced)) - row
    size = FIRST_SCALE
    while True:
        long_enough = lengths[row] >= MIN_PERIODS * size
        spaced, row, place = spaced[long_enough], row[long_enough], place[long_enough]
        if not len(spaced):
            return periods
        # A block and its copy that both lie in a run of a shorter period only show multiples of that period.
        reach = np.zeros(len(numbers) + 1, np.int64)
        for start, end in periods:
            reach[start] = max(reach[start], end)
        reach = np.maximum.accumulate(reach)
        seeds = set()
        for start, distance in repeated_blocks(spaced, size):
            new = (row[start] == row[start + distance]) & (reach[place[start]] < place[start] + distance + size)
            seeds.update(zip(row[start[new]].tolist(), distance[new].tolist()))
        for text, period in sorted(seeds, key=lambda seed: seed[1]):
            begin = int(ends[text] - lengths[text])
            for start, end in periodic_stretches(numbers[begin : ends[text]], period):
                periods.setdefault((begin + start, begin + end), period)
        size *= 2


def _collapse(texts: pa.Array) -> pa.Array:
    """The runs of each text, and its words without the repeats, joined by single spaces."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words, row = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    filled = pc.greater(pc.binary_length(words), 0)
    words, row = words.filter(filled), row[filled.to_numpy(zero_copy_only=False)]
    lengths = np.bincount(row, minlength=len(texts))
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    ends = np.cumsum(lengths)
    kept = np.ones(len(words), bool)
    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    for (start, end), period in sorted(find_runs(numbers, lengths).items(), key=lambda run: (run[0][0], run[1])):
        kept[start + period : end] = False
        text = int(row[start])
        runs[text].append({"start": start - int(ends[text] - lengths[text]), "length": end - start, "period": period})
    left = np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=len(texts)))])
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
    return pa.StructArray.from_arrays([pa.array(runs, RUNS_TYPE[0].type), joined], fields=list(RUNS_TYPE))


def collapse_runs(text: str) -> Column:
    """``runs`` (``start`` and ``length`` in words, ``period``) and ``text`` with one period of each run.

    Words are separated by ASCII white space; case and signs count. Runs are
    sorted by start, then period. A word goes if it lies in any run after that
    run's first period; the rest is joined by single spaces. NULL counts as the
    empty text, which has no runs and stays empty.
    """

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,text:string>")
    def collapse(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        before = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
        parts, first = [], 0
        while first < len(texts):
            end = max(first + 1, int(np.searchsorted(before, before[first] + CHUNK_BYTES, "right")) - 1)
            parts.append(_collapse(texts.slice(first, end - first)))
            first = end
        return pa.concat_arrays(parts) if parts else pa.array([], RUNS_TYPE)

    return collapse(text)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with the most periods, and digests of runs and collapsed text."""
    found = documents.select("doc_id", collapse_runs("text").alias("collapsed")).select("doc_id", "collapsed.*")

    def more_periods(one: Column, other: Column) -> Column:
        ahead = other["length"] * one["period"] - one["length"] * other["period"]
        later = F.when(one["start"] != other["start"], one["start"] - other["start"]).otherwise(one["period"] - other["period"])
        return F.signum(F.when(ahead != 0, ahead).otherwise(later)).cast("int")

    listed = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("most", F.get(F.array_sort("runs", more_periods), F.lit(0))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(listed, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
