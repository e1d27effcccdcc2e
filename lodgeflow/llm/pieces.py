"""SentencePiece encoding with seeded merge-dropout, and its lossless decoding.

A text is cut into words with the spaces before them. Within a word, candidate
merges wait in an agenda, best score first. A keyed hash of the seed, the
document, the word's place in it and the candidate's place skips a share of them.
So a word is cut anew wherever it stands, yet one seed always gives a document
the same segmentation, and every segmentation decodes to the same text. Without dropout the ids are those of the SentencePiece model itself.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from lodgeflow.llm.text import mix, text_blocks

_UNITS = re.compile(" *[^ ]+| +")
_CACHED_LENGTH, _CACHED_UNITS = 40, 120_000
_MASK = (1 << 64) - 1
_NONE = np.iinfo(np.int32).max


def read_model(path: str | None = None) -> bytes:
    """The model file's content; the default is `piece_bpe_32k.model` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _slices(data: bytes, ends: np.ndarray) -> list[bytes]:
    ends = ends.tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _joined(packed: list[bytes], kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Values of all packed arrays, one after the other, and where each one's end."""
    sizes = np.fromiter(map(len, packed), np.int64, len(packed))
    return np.frombuffer(b"".join(packed), kind), np.cumsum(sizes) // np.dtype(kind).itemsize


def _stretches(ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the values of the chosen stretches, in order, and the place in `chosen` that each belongs to."""
    starts = np.concatenate([[0], ends[:-1]])[chosen] if len(chosen) else chosen
    sizes = ends[chosen] - starts
    owner = np.repeat(np.arange(len(chosen)), sizes)
    return np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner], owner


class Segmenter(dict):
    """Maps a word, with the spaces before it, to its packed 32-bit ids without dropout, and remembers short words.

    `merges` has the places of the merges that lead there. Where dropout skips
    none of them, a word keeps these ids; elsewhere it is cut with its own key.
    """

    def __init__(self, pieces: PieceCodec, dropout: float, seed: int):
        super().__init__()
        self.pieces, self.seed, self.skipped_below = pieces, seed, int(dropout * (1 << 32))
        self.merges: dict[str, bytes] = {}

    def __missing__(self, unit: str) -> bytes:
        ids = array("i", self._segment(unit)).tobytes()
        if len(unit) <= _CACHED_LENGTH:
            self[unit] = ids
        return ids

    def learn(self, units: list[str]) -> None:
        """Segment all short words among distinct `units` that aren't known yet, in common rounds."""
        new = [u for u in units if u not in self and len(u) <= _CACHED_LENGTH]
        if len(self) + len(new) > _CACHED_UNITS:
            self.clear()
            self.merges.clear()
            new = [u for u in units if len(u) <= _CACHED_LENGTH]
        odd, *packed = self._cut(new)
        ids, places = (_slices(values.tobytes(), ends * values.itemsize) for values, ends in packed)
        for unit, unknown, own, merges in zip(new, odd.tolist(), ids, places):
            if not unknown:
                self[unit], self.merges[unit] = own, merges

    def with_dropout(self, units: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and where each word's end; merges are skipped by the word's own key.

        Words that repeat are learned, and cut anew only where one of their
        merges is skipped. Others are cut at once with their key, which gives the same ids.
        """
        numbers = dict(zip(dict.fromkeys(units), range(len(units))))
        word = np.fromiter(map(numbers.__getitem__, units), np.int64, len(units))
        distinct, times = list(numbers), np.bincount(word)
        self.learn([distinct[i] for i in np.flatnonzero(times > 1).tolist()])
        merges = [self.merges.get(u) for u in distinct]
        known = np.array([m is not None for m in merges], bool)
        places, place_ends = _joined([m or b"" for m in merges], np.uint64)
        ids, ends = _joined([self[u] if m is not None else b"" for u, m in zip(distinct, merges)], np.int32)

        at, of_word = _stretches(place_ends, word)
        cut_anew = ~known[word]
        cut_anew[of_word[self._skipped(keys[of_word] ^ places[at])]] = True
        changed = np.flatnonzero(cut_anew)
        short = np.fromiter((len(units[i]) <= _CACHED_LENGTH for i in changed.tolist()), bool, len(changed))
        odd, (own, own_ends), _ = self._cut([units[i] for i in changed[short].tolist()], keys[changed[short]])
        single = np.concatenate([changed[~short], changed[short][odd]])
        cut, cut_ends = _joined([array("i", self._segment(units[i], int(keys[i]))).tobytes() for i in single.tolist()], np.int32)

        source = word.copy()
        source[changed[short]] = len(distinct) + np.arange(len(own_ends))
        source[single] = len(distinct) + len(own_ends) + np.arange(len(single))
        all_ends = np.concatenate([ends, own_ends + len(ids), cut_ends + len(ids) + len(own)])
        at, of_word = _stretches(all_ends, source)
        return np.concatenate([ids, own, cut])[at], np.cumsum(np.bincount(of_word, minlength=len(units)))

    def _skipped(self, place: np.ndarray) -> np.ndarray:
        place = place * np.uint64(0x9E3779B97F4A7C15)
        return (place ^ place >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32) < self.skipped_below

    def _cut(self, new: list[str], keys: np.ndarray | None = None) -> tuple[np.ndarray, tuple, tuple]:
        """Which short words have characters that aren't pieces; ids and merge places of all words, each with their ends."""
        if not new:
            none = np.empty(0, np.int64)
            return none.astype(bool), (none.astype(np.int32), none), (none.astype(np.uint64), none)
        size = np.array([len(u) for u in new])
        first = np.concatenate([[0], np.cumsum(size)])
        piece = self.pieces.of_char[np.frombuffer("".join(new).encode("utf-32-le"), np.uint32)]
        unit = np.repeat(np.arange(len(new)), size)
        at = np.arange(len(piece)) - first[unit]
        odd = np.zeros(len(new), bool)
        odd[unit[piece < 0]] = True

        def place_of(left: np.ndarray) -> np.ndarray:
            """Place of the candidates that start at symbols `left`: both starts and the length."""
            after = np.minimum(left + 2, len(piece) - 1)
            end = np.where((left + 2 < len(piece)) & (unit[after] == unit[left]), at[after], size[unit[left]])
            return (at[left] << 40 ^ at[left + 1] << 20 ^ end - at[left]).astype(np.uint64)

        def waiting(i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Rank and merged piece of the candidates that start at symbols `i`."""
            rank, merged = np.full(len(i), _NONE, np.int32), np.zeros(len(i), np.int32)
            inner = np.flatnonzero((i >= 0) & (i + 1 < len(piece)))
            inner = inner[unit[i[inner]] == unit[i[inner] + 1]]
            left = i[inner]
            pair = piece[left].astype(np.int64) << 32 | piece[left + 1]
            found = np.minimum(np.searchsorted(self.pieces.pairs, pair), len(self.pieces.pairs) - 1)
            hit = self.pieces.pairs[found] == pair
            inner, left, found = inner[hit], left[hit], found[hit]
            if keys is not None:
                kept = ~self._skipped(keys[unit[left]] ^ place_of(left))
                inner, found = inner[kept], found[kept]
            merged[inner] = self.pieces.merged[found]
            rank[inner] = self.pieces.rank[merged[inner]]
            return rank, merged

        rank, merged = waiting(np.arange(len(piece)))
        done, made = [], [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        while len(piece):
            starts = np.flatnonzero(np.diff(unit, prepend=-1))
            best = np.minimum.reduceat(rank, starts)
            of_unit = np.repeat(best, np.diff(starts, append=len(unit)))
            ended = of_unit == _NONE
            if ended.any():
                done.append((unit[ended], piece[ended]))
                piece, unit, at, rank, merged, of_unit = (x[~ended] for x in (piece, unit, at, rank, merged, of_unit))
                if not len(piece):
                    break
            chosen = np.flatnonzero(rank == of_unit)
            chosen = chosen[np.diff(unit[chosen], prepend=-1) != 0]
            if keys is None:
                made.append((unit[chosen], place_of(chosen)))
            piece[chosen] = merged[chosen]
            left = np.ones(len(piece), bool)
            left[chosen + 1] = False
            piece, unit, at, rank, merged = (x[left] for x in (piece, unit, at, rank, merged))
            chosen -= np.arange(len(chosen))
            changed = np.concatenate([chosen, chosen[chosen > 0] - 1])
            rank[changed], merged[changed] = waiting(changed)

        def by_word(parts: list[tuple[np.ndarray, np.ndarray]], kind: type) -> tuple[np.ndarray, np.ndarray]:
            word, values = (np.concatenate(x) for x in zip(*parts))
            return values[np.argsort(word, kind="stable")].astype(kind), np.cumsum(np.bincount(word, minlength=len(new)))

        return odd, by_word(done, np.int32), by_word(made, np.uint64)

    def _segment(self, unit: str, key: int | None = None) -> list[int]:
        """Ids of one word of any length; without a key no merge is skipped."""
        scores, known, below = self.pieces.scores, self.pieces.ids, self.skipped_below
        parts: list[str | None] = list(unit)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            merged = parts[left] + parts[right]
            score = scores.get(merged)
            if score is None:
                return
            if key is not None:
                place = (key ^ (left << 40) ^ (right << 20) ^ len(merged)) * 0x9E3779B97F4A7C15 & _MASK
                if ((place ^ place >> 29) * 0xBF58476D1CE4E5B9 & _MASK) >> 32 < below:
                    return
            heapq.heappush(agenda, (-score, left, right, merged))

        for i in range(len(parts) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, merged = heapq.heappop(agenda)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != merged:
                continue
            parts[left], parts[right] = merged, None
            following = after[left] = after[right]
            if following < len(parts):
                before[following] = left
                propose(left, following)
            if before[left] >= 0:
                propose(before[left], left)
        ids: list[int] = []
        for part in parts:
            if part is not None:
                ids += (known[part],) if part in known else [self.pieces.byte_ids[b] for b in part.encode()]
        return ids


class PieceCodec:
    """Pieces of a SentencePiece merge model with byte fallback; spaces are kept as spaces."""

    def __init__(self, model: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids, self.scores, self.byte_ids = {}, {}, {}
        self.raw = [b""] * model.get_piece_size()
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(name[3:5], 16)
                self.byte_ids[value], self.raw[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = name.replace("▁", " ")
                if " " in piece.lstrip(" "):
                    raise ValueError(f"piece {i} spans words, which this codec doesn't merge")
                self.ids[piece], self.scores[piece], self.raw[i] = i, model.get_score(i), piece.encode()
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte fallback, so not every text could be decoded")
        halves = sorted((self.ids[p[:k]] << 32 | self.ids[p[k:]], i) for p, i in self.ids.items()
                        for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*halves))
        self.rank = np.full(len(self.raw), _NONE, np.int32)
        self.rank[sorted(self.ids.values(), key=lambda i: -model.get_score(i))] = np.arange(len(self.ids))
        self.of_char = np.full(0x110000, -1, np.int32)
        self.of_char[:128] = [self.byte_ids[b] for b in range(128)]  # what has no piece stays a byte and never merges
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self._segmenters: dict[tuple[float, int], Segmenter] = {}

    def encode_all(self, texts: list[str | None], dropout: float = 0.0, seed: int = 0,
                   doc_ids: list[int | None] | None = None) -> list[np.ndarray]:
        """Ids of each text; none for an empty text or null. With dropout, they also depend on the document's id."""
        if (dropout, seed) not in self._segmenters:
            self._segmenters[dropout, seed] = Segmenter(self, dropout, seed)
        segmenter = self._segmenters[dropout, seed]
        units = [_UNITS.findall(" " + text) if text else [] for text in texts]
        if not dropout:
            segmenter.learn(list(set().union(*units)))
            return [np.frombuffer(b"".join(map(segmenter.__getitem__, own)), np.int32) for own in units]
        keys = [np.empty(0, np.uint64)]
        start = mix(np.array([seed & _MASK], np.uint64))
        for doc_id, own in zip(doc_ids or [0] * len(texts), units):
            document = mix(start + np.uint64((doc_id or 0) & _MASK))
            keys.append(mix(document + np.arange(len(own), dtype=np.uint64)))
        ids, ends = segmenter.with_dropout([u for own in units for u in own], np.concatenate(keys))
        return np.split(ids, np.concatenate([[0], ends])[np.cumsum(list(map(len, units)))[:-1]])

    def forget(self) -> None:
        """Drop the remembered words; called at the end of a task."""
        self._segmenters.clear()

    def encode(self, text: str | None, dropout: float = 0.0, seed: int = 0) -> np.ndarray:
        return self.encode_all([text], dropout, seed)[0]

    def decode(self, ids: np.ndarray) -> str:
        """The exact text that was encoded."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode()[1:]


_codecs: dict[int, PieceCodec] = {}


def shared_codec(model: bytes) -> PieceCodec:
    """One codec per Python worker, so that its tables are built once."""
    key = zlib.crc32(model)
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode_documents(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """`doc_id`, `token_ids`, `n_tokens` and `lossless` of every row, from its whole text.

    Merges are skipped anew for every word of every document, so that a common
    word is cut in many ways across the corpus. `lossless` tells whether
    decoding gives the text back. A null text has no tokens, like an empty one.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        codec = shared_codec(shared.value)
        for block in text_blocks(batches):
            texts = block.column("text").to_pylist()
            ids = codec.encode_all(texts, dropout, seed, block.column("doc_id").to_pylist())
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                pa.array(np.diff(ends)), pa.array([codec.decode(i) == (t or "") for i, t in zip(ids, texts)]),
            ], ["doc_id", "token_ids", "n_tokens", "lossless"])
        codec.forget()

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, token_ids array<int>, n_tokens long, lossless boolean")


def decode_documents(tokens: DataFrame, model: bytes) -> DataFrame:
    """`doc_id` and `text` from `doc_id` and `token_ids`; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def decode(batches):
        codec = shared_codec(shared.value)
        for batch in batches:
            lists = batch.column("token_ids")
            texts = [codec.decode(np.array(x.as_py() or [], np.int32)) for x in lists]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")
