"""Byte-level byte-pair encoding by replaying the merges over many words at once.

A vocabulary file gives each token's bytes and its rank, which is also its id.  Texts are split into
words by a pattern, and the distinct words of a large portion of the corpus are encoded together: an
inverted index tells for each merge where in the words its pair stands, the merges are applied in order
of rank, and only the neighbours of a merged pair change their entries.  Words do not affect each
other, so any portions give the same ids, and tasks need no exchange.  Words seen before are remembered.

Ids are stored as little-endian unsigned 32-bit integers, the form that training jobs map into memory.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.llm.unit_memory import UnitMemory, portions

#: English contractions, letters, digits, other marks (each with a blank before it), blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are encoded together.
PORTION_BYTES = 4_000_000
NONE, NO_TOKEN = -1, (1 << 31) - 1


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in order of rank."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, file))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must count from 0 without gaps")
    return [token for _, token in ranked]


class Merges:
    """The tokens of a vocabulary, and which token each pair of them makes."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        ranks = {token: rank for rank, token in enumerate(tokens)}
        made = sorted((ranks[token[:cut]] << 32 | ranks[token[cut:]], rank) for token, rank in ranks.items()
                      for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks)
        self.pairs, self.made = (np.array([*column, NONE], np.int64) for column in zip(*made))
        self.pairs[-1] = np.iinfo(np.int64).max  # greater than any pair, so a search always ends on an entry

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or ``NONE``."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.made[at], NONE)


class MergeReplay:
    """Encodes sets of words by applying every merge to all of them, lowest rank first."""

    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self.ranks = {token: rank for rank, token in enumerate(merges.tokens)}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])

    def learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` one after the other, and how many each has; a word that is a token has one."""
        coded = [word.encode() for word in words]
        whole = np.fromiter((self.ranks.get(word, NONE) for word in coded), np.int64, len(coded))
        unknown = np.flatnonzero(whole == NONE)
        parts, sizes = self.replay([coded[i] for i in unknown.tolist()])
        counts = np.ones(len(coded), np.int64)
        counts[unknown] = sizes
        ids = np.repeat(whole, counts)
        ids[ids == NONE] = parts
        return ids.astype(np.int32), counts

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` one after the other, and how many each has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends, size = np.cumsum(lengths), int(lengths.sum())
        # One sequence for all words.  Position ``size`` stands for "no neighbour"; no pair has its token.
        token = np.append(self.byte_ids[np.frombuffer(b"".join(words), np.uint8)], NO_TOKEN)
        left, right = np.arange(-1, size), np.arange(1, size + 2)
        left[ends - lengths], right[ends - 1], right[size] = size, size, size
        pair = np.full(size + 1, NONE)
        places: dict[int, list[int]] = defaultdict(list)  # the inverted index: merge to places of its pair
        waiting: list[int] = []

        def look_up(at: np.ndarray) -> None:
            """Find what the pairs at these places make, and enter them in the index."""
            pair[at] = made = self.merges.of(token[at], token[right[at]])
            some = made != NONE
            for place, rank in zip(at[some].tolist(), made[some].tolist()):
                if rank not in places:
                    heapq.heappush(waiting, rank)
                places[rank].append(place)

        look_up(np.arange(size))
        while waiting:
            rank = heapq.heappop(waiting)
            at = np.array(sorted(set(places.pop(rank))))
            at = at[pair[at] == rank]  # other merges may have taken one of the two
            at = at[first_of_overlapping(at, right)]
            gone = right[at]
            after = right[gone]
            token[at], token[gone], pair[gone] = rank, NONE, NONE
            right[at], left[after] = after, at
            before = left[at]
            look_up(np.concatenate((at, before[before < size])))
        alive = token[:size] != NONE
        return token[:size][alive], np.diff(np.concatenate(([0], np.cumsum(alive)[ends - 1])))


def first_of_overlapping(at: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the pairs at the ascending places ``at`` to merge: in a chain of overlapping ones, every other."""
    place = np.arange(len(at))
    follows = np.zeros(len(at), bool)
    follows[1:] = right[at[:-1]] == at[1:]
    return (place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0


class BytePairEncoder:
    """Ids of texts, each distinct word encoded once."""

    def __init__(self, merges: Merges, pattern: str = SPLIT_PATTERN) -> None:
        self.split = regex.compile(pattern).findall
        self.memory = UnitMemory(MergeReplay(merges).learn)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` one after the other, and where each text's ids start and end."""
        return self.memory.encode(map(self.split, texts))


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                     pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``id_col``, ``n_tokens`` and ``token_ids`` (binary, 4 bytes an id) of every document.

    The text is taken as it stands: names of special tokens are plain text.  A null text counts as empty
    and has no tokens.  Repeated rows give repeated rows, and other columns of ``docs`` are ignored.
    The rank file is read once on the driver.  Which characters are letters or digits is up to the
    Unicode version of the ``regex`` library.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Merges(read_ranks(rank_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(shared.value, pattern)
        for batch in batches:
            for part in portions(batch, PORTION_BYTES):
                ids, ends = encoder.encode(part.column(1).to_pylist())
                packed = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(ends)), pa.array(packed, pa.binary())],
                                                 ["id", "n_tokens", "token_ids"])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_tokens long, token_ids binary").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (``id_col``, ``n_tokens``, ``token_ids``) with ``decoded``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = shared.value.__getitem__
        for part in (part for batch in batches for part in portions(batch, PORTION_BYTES)):
            texts = [None if ids is None else b"".join(map(spell, np.frombuffer(ids, "<u4").tolist()))
                     for ids in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                             [*part.schema.names, "decoded"])

    source = encoded.select(F.col(id_col).alias("id"), "token_ids", "n_tokens")
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, token_ids binary, n_tokens long, decoded binary").withColumnRenamed("id", id_col)
