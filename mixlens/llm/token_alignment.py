"""Alignment of two tokenizers: which tokens of a byte-level and of a SentencePiece model overlap.

Both models spell the same bytes, cut at different places.  The tokens are merged like two sorted lists
of end offsets: a pointer into each list stands on a pair of tokens that overlap (a link), and the one
whose token ends first moves on; where both end together, the text is cut into groups.  All documents
of a portion advance together, one NumPy step moving every pair of pointers.  Finished ones leave the
state vector.  A long document has several pairs of pointers, each with a stretch of its tokens, so it
does not keep the others waiting.

How often two ids are linked is counted over the whole corpus.  Each portion of texts contributes its
distinct pairs once, and gets their counts back by a join; no document's links are spread out as rows.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoder, Merges
from mixlens.llm.common import stored
from mixlens.llm.sentencepiece_backend import MARKER, PieceModel
from mixlens.llm.unit_memory import portions

#: Longer texts are encoded by merge replay: the library's pattern search fails on very long runs of blanks.
LIBRARY_CHARS = 200_000
#: Tokens that one pair of pointers passes at most.
STRETCH = 256
#: Bytes of text that are aligned together.
PORTION_BYTES = 2_000_000


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of every token of a byte-level model file of the ``tokenizers`` library, by id.

    Such a file writes each byte as a printable character: itself if it is one, else the next free one
    from U+0100 on.  Special tokens are left out, as they never come from a text.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = (b for b in range(256) if b not in plain)
    spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"] for token in model["added_tokens"]}
    ranked = sorted((i, token) for token, i in model["model"]["vocab"].items() if token not in special)
    if [i for i, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ids must count from 0 without gaps")
    return [bytes(map(spelled.__getitem__, token)) for _, token in ranked]


def align(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two lists of tokens over the same bytes, and which of them end a group.

    ``ends_*`` are the tokens' end offsets, ``starts`` the first tokens of the documents in the first list.
    """
    stretch = np.unique(np.concatenate((starts, np.arange(0, len(ends_a), STRETCH))))
    a, stop = stretch[stretch < len(ends_a)], np.append(stretch[1:], len(ends_a))
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), "right")
    # Each step moves at least one pointer, so the sum of both is a place of its own for every link.
    of_a, ends_group = np.full(len(ends_a) + len(ends_b), -1), np.zeros(len(ends_a) + len(ends_b), bool)
    while len(a):
        ahead = ends_a[a] - ends_b[b]
        of_a[a + b], ends_group[a + b] = a, ahead == 0
        a, b = a + (ahead <= 0), b + (ahead >= 0)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    place = np.flatnonzero(of_a >= 0)
    return of_a[place], place - of_a[place], ends_group[place]


class PairEncoder:
    """Encodes and aligns batches of texts with both models."""

    def __init__(self, tokens: list[bytes], pieces: bytes) -> None:
        import sentencepiece
        import tiktoken

        self.tokens = tokens
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, special_tokens={},
                                       mergeable_ranks={token: i for i, token in enumerate(tokens)})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self.second.get_piece_size())
        self.spelled = [bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace(MARKER, " ").encode()
                        for i in ids for piece in [self.second.id_to_piece(i)]]
        self.size_a, self.size_b = (np.fromiter(map(len, tokens), np.int32) for tokens in (tokens, self.spelled))
        model = PieceModel.parse(pieces)
        # Such a model only turns blanks into markers, so a marker in the text itself, which is longer, is all
        # that its pieces can spell differently.
        self.plain = model.byte_fallback and not model.character_map and not model.remove_extra_blanks
        # Every id as it stands in a group: followed by another, or last in its list.
        self.texts = [b"%d%c" % (i, mark) for tokens, last in ((tokens, b"|"), (self.spelled, b";"))
                      for mark in (b",", last) for i in range(len(tokens))]

    @cached_property
    def replay(self) -> BytePairEncoder:
        return BytePairEncoder(Merges(self.tokens))

    def encode_first(self, text: str) -> np.ndarray:
        """The byte-level model's ids of ``text``."""
        return self.first.encode_to_numpy(text, disallowed_special=()) if len(text) <= LIBRARY_CHARS else self.replay.encode([text])[0]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both models one after the other, and each text's bounds in them.

        The second model puts a blank before the text, so the first gets one too.  Texts that the second
        does not spell byte by byte have no tokens in either.
        """
        told = [np.array(ids, np.int32) for ids in self.second.encode(texts, num_threads=1)]
        whole = [bool(text) and self.size_b[ids].sum() == 1 + len(text.encode()) and (
            self.plain or b"".join(map(self.spelled.__getitem__, ids.tolist())) == b" " + text.encode())
            for text, ids in zip(texts, told)]
        none = np.zeros(0, np.int32)
        first = [self.encode_first(f" {text}").astype(np.int32) if ok else none for text, ok in zip(texts, whole)]
        second = [ids if ok else none for ids, ok in zip(told, whole)]
        bounds = (np.cumsum([0, *map(len, ids)]) for ids in (first, second))
        return np.concatenate(first), next(bounds), np.concatenate(second), next(bounds)

    def groups(self, ids: tuple[np.ndarray, np.ndarray], bounds: tuple[np.ndarray, np.ndarray],
               links: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``links`` are those that end a group."""
        last_a, last_b = links
        per_group = np.diff(np.concatenate(([-1], last_a))), np.diff(np.concatenate(([-1], last_b)))
        before_a = np.repeat(last_b - per_group[1] + 1, per_group[0])  # tokens of the other model in earlier groups
        before_b = np.repeat(last_a + 1, per_group[1])
        codes = np.zeros(len(ids[0]) + len(ids[1]), np.int32)
        size_a, size_b = len(self.size_a), len(self.size_b)
        marked_a, marked_b = ids[0].copy(), ids[1] + 2 * size_a
        marked_a[last_a] += size_a
        marked_b[last_b] += size_b
        codes[np.arange(len(marked_a)) + before_a], codes[np.arange(len(marked_b)) + before_b] = marked_a, marked_b
        ends = (bounds[0] + bounds[1]).tolist()
        return [b"".join(map(self.texts.__getitem__, codes[a:b].tolist()))[:-1] for a, b in itertools.pairwise(ends)]

    def align_texts(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Per text: tokens, groups and links; per portion: the distinct linked ids and which one each link has."""
        ids_a, bounds_a, ids_b, bounds_b = self.encode(texts)
        ends_a, ends_b = np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b])
        of_a, of_b, last = align(ends_a, ends_b, bounds_a[:-1])
        bounds = np.searchsorted(of_a, bounds_a)
        pairs, links, counts = np.unique(ids_a[of_a].astype(np.int64) << 32 | ids_b[of_b], return_inverse=True, return_counts=True)
        return {"n_a": np.diff(bounds_a), "n_b": np.diff(bounds_b), "n_links": np.diff(bounds),
                "n_groups": np.diff(np.concatenate(([0], np.cumsum(last)))[bounds]),
                "groups": self.groups((ids_a, ids_b), (bounds_a, bounds_b), (of_a[last], of_b[last])),
                "links": np.split(links.astype(np.int32), bounds[1:-1]), "pairs": pairs, "counts": counts}


COLUMNS = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<int>, portion long, "
           "pairs array<long>, pair_links array<long>")


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id",
                    text_col: str = "text", with_groups: bool = False) -> DataFrame:
    """Every document encoded by both models and aligned.

    Returns ``id_col``, the numbers of tokens (``n_a``, ``n_b``), groups and links, ``groups_sha256`` and,
    ``with_groups``, the groups themselves.  ``links`` refers to the distinct id pairs of the
    document's ``portion`` of the table; one row of each portion lists them (``pairs``, the first model's
    id in the upper 32 bits) with their links.  Texts that are null, empty or not spelled exactly by the
    second model have no tokens and empty groups.  Repeated rows give repeated rows.
    """
    with open(piece_file, "rb") as file:
        pieces = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((byte_level_tokens(byte_level_file), pieces))
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    schema = f"id {source.schema[0].dataType.simpleString()}, {COLUMNS}" + ", groups string" * with_groups
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, portion = PairEncoder(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in portions(batch, PORTION_BYTES):
                texts = part.column(1).to_pylist()
                found = encoder.align_texts(texts)
                rest = [None] * (len(texts) - 1)
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in found["groups"]]
                columns = [*(pa.array(found[name]) for name in ("n_a", "n_b", "n_groups", "n_links")), pa.array(digests),
                           pa.array(found["links"], pa.list_(pa.int32())), pa.array(np.full(len(texts), portion)),
                           *(pa.array([found[name], *rest], pa.list_(pa.int64())) for name in ("pairs", "counts"))]
                if with_groups:
                    columns.append(pa.array([g.decode() for g in found["groups"]]))
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)
                portion += 1

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus join each pair of ids, and whether no other pair of its ``b`` has more."""
    pairs = aligned.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "pair_links")).alias("x"))
    counts = pairs.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.pair_links").alias("n"))
    counts = stored(counts.withColumn("b", F.expr("pair & 4294967295")), "pair-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "b").select(  # one row for each token of the second model
        "pair", F.shiftright("pair", 32).alias("a"), "b", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``aligned`` with ``n_best``, links whose pair is its ``b``'s most frequent one, and ``count_sum``, their pairs' counts.

    ``aligned`` must be a stored table, since both sides of the join refer to its portions.
    """
    keep = [id_col, "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    texts = aligned.select("portion", "links", *keep)
    told = aligned.where("pairs is not null").select(
        F.col("portion").alias("owner"), F.posexplode("pairs").alias("at", "pair")).join(
        counts, "pair").select("owner", "at", "n", "best")
    names = [*keep, "n_best", "count_sum"]

    def run(texts: pa.Table, told: pa.Table) -> pa.Table:
        n, best = np.zeros(len(told), np.int64), np.zeros(len(told), np.int64)
        at = told["at"].to_numpy()
        n[at], best[at] = told["n"].to_numpy(), told["best"].to_numpy()
        links = texts["links"].combine_chunks()
        flat, ends = links.flatten().to_numpy(), np.cumsum(links.value_lengths().to_numpy())
        sums = [np.diff(np.concatenate(([0], np.cumsum(values[flat])))[np.concatenate(([0], ends))]) for values in (best, n)]
        return pa.table([*(texts[name] for name in keep), *map(pa.array, sums)], names)

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in texts.select(*keep).schema)
    return texts.groupBy("portion").cogroup(told.groupBy("owner")).applyInArrow(
        run, f"{kinds}, n_best long, count_sum long")
