"""Vectorised word hashing over blocks of texts, shared by the operators that run numpy in tasks.

A word is a run of code points other than space and the controls tab to
carriage return; A-Z count as lower case. Working on UTF-8 bytes gives the
same words, because all those separators are single bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `block_bytes` of text; a longer text stays whole.

    Each row counts at least a kilobyte, so that very short texts don't make blocks of very many rows.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(size + 1024, dtype=np.int64) // block_bytes
        cuts = np.flatnonzero(np.diff(block)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def keep_texts(docs: DataFrame, accepted: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """Rows whose text is accepted, with all their columns; `accepted` maps texts to booleans, in the tasks."""
    def keep(batches):
        for block in text_blocks(batches):
            yield block.filter(pa.array(accepted(block.column("text").to_pylist())))

    return docs.mapInArrow(keep, docs.schema)


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64, for positions 0 to n-1."""
    if len(_powers["up"]) < n:
        room = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(room, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end; A-Z count as lower case."""
    up, down = _power_table(len(data))
    lower = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(lower * up, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and the index of each text's first word (one more entry ends the last)."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    ends_of_text = np.cumsum([len(r) + 1 for r in raw])
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    before = np.empty_like(gap)
    before[0], before[1:] = True, gap[:-1]
    starts, ends = np.flatnonzero(before & ~gap), np.flatnonzero(gap & ~before)
    return span_hashes(data, starts, ends), np.concatenate([[0], np.searchsorted(starts, ends_of_text)])


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `width` words; a shorter text is one run of all its words."""
    words, first = word_hashes(texts)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k:k + len(runs)] * factors[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            sets.append(np.unique(runs[a:b - width + 1]))
        elif b > a:
            whole = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(whole + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
