"""SentencePiece models on the ``tokenizers`` library.

The model file is a protobuf message.  This module reads the fields it needs from it and builds the
same tokenizer from the other library's parts: the normaliser (with its compiled character map), the
metaspace marker, the pieces with their unigram scores or, for a byte-pair model, the merges they
imply, and byte fallback.  Batches are encoded by several threads.  ``encode_documents`` can compare
every text's ids with those that the ``sentencepiece`` library gives for the text as it stands, and
reports the outcome per row.  ``decode_documents`` turns ids back into texts.
"""

from __future__ import annotations

import itertools
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from mixlens.llm.unit_memory import UnitMemory, portions

MARKER = "▁"
#: Bytes of text that are encoded together.
PORTION_BYTES = 1_000_000
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def wire_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
            continue
        size = varint() if tag & 7 == 2 else {1: 8, 5: 4}[tag & 7]
        yield tag >> 3, data[at:at + size]
        at += size


@dataclass
class PieceModel:
    """The parts of a SentencePiece model file that encoding depends on."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    dummy_prefix: bool = True
    remove_extra_blanks: bool = True
    escape_blanks: bool = True
    marker_is_suffix: bool = False

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        out = cls()
        for number, value in wire_fields(data):
            if number == 1:
                piece = dict(wire_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                out.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(wire_fields(value))
                out.kind = trainer.get(3, UNIGRAM)
                out.byte_fallback = bool(trainer.get(35, 0))
                out.marker_is_suffix = bool(trainer.get(24, 0))
            elif number == 3:
                rules = dict(wire_fields(value))
                out.character_map = rules.get(2, b"")
                out.dummy_prefix = bool(rules.get(3, 1))
                out.remove_extra_blanks = bool(rules.get(4, 1))
                out.escape_blanks = bool(rules.get(5, 1))
        return out


def implied_merges(vocabulary: dict[str, int], scores: dict[str, float]) -> list[tuple[str, str]]:
    """Merges of a byte-pair model: each way to make a piece from two others, best score first."""
    found = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in vocabulary and right in vocabulary:
                found.append((-score, vocabulary[left], vocabulary[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """A ``tokenizers`` pipeline that gives the model's ids."""
    if model.kind not in (UNIGRAM, BPE) or model.marker_is_suffix or not model.escape_blanks:
        raise ValueError("only unigram and byte-pair models with a leading blank marker are supported")
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback)
    else:
        vocabulary = {p: i for i, (p, _, _) in enumerate(model.pieces)}
        usable = {p: s for p, s, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
        core = models.BPE(vocabulary, implied_merges({p: vocabulary[p] for p in usable}, usable),
                          unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = []
    if model.character_map:
        steps.append(normalizers.Precompiled(model.character_map))
    if model.remove_extra_blanks:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    steps.append(normalizers.Replace(" ", MARKER))
    tokenizer.normalizer = normalizers.Sequence(steps)
    # No piece may then reach over a blank, so words can be encoded one by one (and remembered).
    if not any(MARKER in piece.lstrip(MARKER) for piece, _, _ in model.pieces):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+"), "isolated")
    parts = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
    if model.dummy_prefix:
        parts.append(decoders.Strip(" ", 1, 0))
    tokenizer.decoder = decoders.Sequence(parts)
    own = [AddedToken(p, normalized=False) for p, _, kind in model.pieces if kind == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    return tokenizer


class PieceDecoder:
    """Turns token ids into text; bytes that are no UTF-8 become replacement characters."""

    def __init__(self, model: PieceModel) -> None:
        self.spelled = [self.spell(piece, kind) for piece, _, kind in model.pieces]
        # The blank that encoding puts before a text belongs to the first piece, if that is a plain one.
        strips = model.dummy_prefix or model.remove_extra_blanks
        self.blank_first = {i for i, (piece, _, kind) in enumerate(model.pieces)
                            if strips and piece.startswith(MARKER) and kind in (NORMAL, USER_DEFINED)}

    @staticmethod
    def spell(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return {CONTROL: "", UNKNOWN: " ⁇ "}.get(kind, piece.replace(MARKER, " ")).encode()

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace")
        first = next((i for i in ids if self.spelled[i]), None)
        return text[1:] if first in self.blank_first else text

    def gives(self, flat: np.ndarray, bounds: np.ndarray, texts: list[str]) -> np.ndarray:
        """Whether the ids between each pair of bounds decode to the text."""
        spelled = self.spelled.__getitem__
        out = np.zeros(len(texts), bool)
        for k, (start, stop, text) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), texts)):
            ids = flat[start:stop].tolist()
            # With a plain first piece the bytes can be compared as they are; all else takes the long way.
            out[k] = (b"".join(map(spelled, ids)) == b" " + text.encode() if ids and ids[0] in self.blank_first
                      else self.decode(ids) == text)
        return out


class BatchEncoder:
    """Encodes batches of texts, each distinct word once.

    Where no piece reaches over a blank, a text's ids are its words' ids one after the other; other
    models get whole texts as their units.
    """

    def __init__(self, data: bytes, verify: bool, threads: int) -> None:
        import sentencepiece

        model = PieceModel.parse(data)
        self.normalizer = build_tokenizer(model).normalizer
        self.core = build_tokenizer(model)
        self.core.normalizer = normalizers.Sequence([])
        self.decoder = PieceDecoder(model)
        self.plain = not model.character_map and not model.remove_extra_blanks
        self.prefix = " " if model.dummy_prefix else ""
        by_word = (not any(MARKER in piece.lstrip(MARKER) for piece, _, _ in model.pieces)
                   and not any(kind == USER_DEFINED for *_, kind in model.pieces)
                   and (model.dummy_prefix or not model.remove_extra_blanks))
        self.units = re.compile(f"[ {MARKER}]*[^ {MARKER}]+|[ {MARKER}]+" if by_word else "(?s:.+)").findall
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data) if verify else None
        self.threads = threads
        self.memory = UnitMemory(self.learn)

    def normalized(self, text: str) -> str:
        """The text as the model sees it, but that blanks may still stand for markers."""
        if self.plain:
            return self.prefix + text if text else ""
        return self.normalizer.normalize_str(text)

    def learn(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units one after the other, and how many each has."""
        marked = [unit.replace(" ", MARKER) for unit in units]
        ids = [e.ids for e in self.core.encode_batch_fast(marked, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(itertools.chain.from_iterable(ids), np.int32, sizes.sum()), sizes

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Ids, and whether they decode to the text and equal the reference's, for each text.

        The reference gets the texts as they stand, so its own normaliser and word bounds count.
        """
        flat, bounds = self.memory.encode(self.units(self.normalized(text)) for text in texts)
        back = self.decoder.gives(flat, bounds, texts)
        same = np.zeros(len(texts), bool)
        if self.reference:
            told = self.reference.encode(texts, num_threads=self.threads)
            same = np.fromiter(map(len, told), np.int64, len(told)) == np.diff(bounds)
            theirs = np.fromiter(itertools.chain.from_iterable(itertools.compress(told, same)), np.int32)
            differs = np.concatenate(([0], np.cumsum(theirs != flat[np.repeat(same, np.diff(bounds))])))
            ends = np.concatenate(([0], np.cumsum(np.diff(bounds)[same])))
            same[same] = differs[ends[1:]] == differs[ends[:-1]]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat)), back, same


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                     verify: bool = True, threads: int = 2) -> DataFrame:
    """Token ids of every document, and whether they decode to the text again.

    Returns ``id_col``, ``n_tokens``, ``token_ids``, ``round_trip`` (decoding the ids gives the text)
    and, with ``verify``, ``same_as_reference`` (the ``sentencepiece`` library gives the same ids).
    The model file is read once on the driver.  A null text counts as empty and has no tokens.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        encoder = BatchEncoder(shared.value, verify, threads)
        for batch in batches:
            for part in portions(batch, PORTION_BYTES):
                ids, back, same = encoder.encode(part.column(1).to_pylist())
                columns = [part.column(0), ids.value_lengths().cast(pa.int64()), ids, pa.array(back), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns[:len(names)], names)

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    names = ["id", "n_tokens", "token_ids", "round_trip"] + ["same_as_reference"] * verify
    schema = (f"id {source.schema[0].dataType.simpleString()}, n_tokens long, token_ids array<int>, "
              "round_trip boolean" + ", same_as_reference boolean" * verify)
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_documents(tokens: DataFrame, model_file: str, id_col: str = "doc_id",
                     ids_col: str = "token_ids") -> DataFrame:
    """``id_col`` and ``text`` of every row of token ids; null ids give a null text."""
    with open(model_file, "rb") as file:
        shared = tokens.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(PieceModel.parse(shared.value))
        for batch in batches:
            texts = [decoder.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    source = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    schema = f"id {source.schema[0].dataType.simpleString()}, text string"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)

