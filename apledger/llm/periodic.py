"""Stretches of text that repeat themselves: runs of words with a period."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apledger.llm.tables import bounded_batches, slices

#: A run has so many words at least, and its period fits so often.  The search relies on four times or more.
LEAST_WORDS = 6
LEAST_TIMES = 4
#: Periods below this are found by laying the text over itself.
DIRECT = 8

_MIX = np.uint64(0x9E3779B97F4A7C15)
_NEVER = ~np.uint64(0)


def _names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number pairs of names so that equal pairs get the same number; what occurs once gets a negative one."""
    result = -1 - np.arange(len(first), dtype=np.int64)
    open_places = np.flatnonzero((first >= 0) & (second >= 0))
    _, name, count = np.unique(first[open_places] * (len(first) + 1) + second[open_places], return_inverse=True, return_counts=True)
    again = count[name] > 1
    result[open_places[again]] = name[again]
    return result


def _later(values: np.ndarray, step: int) -> np.ndarray:
    """The value ``step`` places on; -1 beyond the end."""
    return np.concatenate((values[step:], np.full(min(step, len(values)), -1)))


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The lowest key of each window of this width."""
    count = len(keys) - width + 1
    rows = np.concatenate((keys, np.full(-len(keys) % width, _NEVER))).reshape(-1, width)
    before = np.minimum.accumulate(rows, 1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def _overlaid(words: np.ndarray, period: int) -> np.ndarray:
    """Start, end and period of all stretches that equal the text ``period`` words on."""
    same = np.concatenate(([False], words[:-period] == words[period:], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    return np.stack((edges[::2], edges[1::2] + period, np.full(len(edges) // 2, period)), 1)


def synchronising_positions(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions chosen by the ``2 * scale`` words after them alone, so equal contexts choose alike.

    A position is chosen where the lowest hash of the next ``scale + 1``
    strings of ``scale`` words is the first or the last of them.  Strings that
    repeat with a quarter of the scale or less, known from shorter ``runs``,
    never count; otherwise a plain repetition would choose every position.
    Any other stretch of ``3 * scale`` words has a chosen position among its
    first ``scale``.
    """
    keys = names.view(np.uint64) * _MIX
    regions = runs[(4 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    depth = np.zeros(len(keys) + 1, np.int64)
    np.add.at(depth, regions[:, 0], 1)
    np.add.at(depth, regions[:, 1] - scale + 1, -1)
    keys[np.cumsum(depth[:-1]) > 0] = _NEVER
    low = _lowest(keys, scale + 1)
    return np.flatnonzero(((low == keys[:len(low)]) | (low == keys[scale:])) & (low != _NEVER))


def _runs_at_scale(names: list[np.ndarray], scale: int, runs: np.ndarray) -> np.ndarray:
    """Runs with periods from ``scale`` to below twice of it.

    ``names`` has the names of all strings of 1, 2, 4 and so on up to
    ``2 * scale`` words.  Chosen positions that follow each other with the same
    context propose their distance as a period.  The contexts of a run overlap,
    and its ends are less than ``scale`` words outside them.
    """
    context, length = names[-1], len(names[0])
    chosen = synchronising_positions(names[-2], scale, runs)
    chosen = chosen[context[chosen] >= 0]
    chosen = chosen[np.argsort(context[chosen], kind="stable")]
    period = np.diff(chosen)
    fits = (context[chosen[1:]] == context[chosen[:-1]]) & (period >= scale) & (period < 2 * scale)
    start, period = chosen[:-1][fits], period[fits]
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    new = np.flatnonzero((np.diff(period, prepend=0) != 0) | (np.diff(start, prepend=0) > 2 * scale))
    end = start[np.append(new[1:], len(start)) - 1] + 2 * scale if len(new) else start
    start, period = start[new], period[new]
    for size, name in reversed([(1 << i, name) for i, name in enumerate(names[:-1])]):
        before = np.maximum(start - size, 0)
        start = np.where((start >= size) & (name[before] == name[before + period]), before, start)
        after = np.minimum(end + period, length - 1)
        end = np.where((end + period < length) & (name[np.minimum(end, length - 1)] == name[after]), end + size, end)
    return np.stack((start, end + period, period), 1)


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, end and smallest period of all runs, by start, then period.

    ``words`` holds a number per word.  A run is as long as its period allows.
    Short periods are found by laying the text over itself, longer ones scale
    by scale from synchronising positions.  Strings that occur once are left
    out of each next scale, so text without repetitions takes few steps.
    """
    found = [np.empty((0, 3), np.int64)]
    found += [_overlaid(words, period) for period in range(1, min(DIRECT, len(words) // LEAST_TIMES + 1))]
    long_enough = lambda runs: runs[runs[:, 1] - runs[:, 0] >= np.maximum(LEAST_WORDS, LEAST_TIMES * runs[:, 2])]
    runs, names, scale = long_enough(np.concatenate(found)), [_names(words, np.zeros_like(words))], 1
    while (names[-1] >= 0).any() and LEAST_TIMES * scale <= len(words):
        names.append(_names(names[-1], _later(names[-1], scale)))
        if scale >= DIRECT:
            runs = np.concatenate((runs, long_enough(_runs_at_scale(names, scale, runs))))
        scale *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch with a period also fits its multiples.
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _run_words(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray]:
    """The words of each text, and one number per word; only equal words of the same text share it."""
    words = [t.split() for t in texts]
    flat = pa.array([w for ws in words for w in ws], pa.binary()).dictionary_encode()
    text = np.repeat(np.arange(len(words)), [len(ws) for ws in words])
    return words, flat.indices.to_numpy() + text * max(len(flat.dictionary), 1)


def collapse_runs(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Find stretches of words that repeat at least four times, and keep their first period only.

    Words are separated by ASCII white space.  Returns one row per row:
    ``key``, ``runs`` (``start`` word from 0, ``length`` and smallest
    ``period``, by start, then period) and ``collapsed``, the kept words joined by
    single blanks.  Overlapping runs count each; a word goes if any run repeats
    it.  A null text counts as empty and has no runs.
    """
    bounded_batches(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, numbers = _run_words(part.column("text").cast(pa.binary()).to_pylist())
                runs = find_runs(numbers)
                ends = np.cumsum([len(ws) for ws in words])
                depth = np.zeros(len(numbers) + 1, np.int64)
                np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                np.add.at(depth, runs[:, 1], -1)
                kept = np.cumsum(depth) <= 0
                owner = np.searchsorted(ends, runs[:, 0], side="right")
                bounds = np.searchsorted(owner, np.arange(len(words) + 1))
                texts = []
                for i, ws in enumerate(words):
                    if bounds[i] < bounds[i + 1]:
                        ws = [w for w, keep in zip(ws, kept[ends[i] - len(ws):ends[i]].tolist()) if keep]
                    texts.append(b" ".join(ws))
                starts = runs[:, 0] - (ends - np.array([len(ws) for ws in words], np.int64))[owner]
                each = pa.StructArray.from_arrays([pa.array(starts), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), each),
                                                  pa.array(texts, pa.binary()).cast(pa.string())], ["key", "runs", "collapsed"])

    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(run, f"key {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
            .withColumnRenamed("key", key))
