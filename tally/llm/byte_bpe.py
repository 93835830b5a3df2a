"""Byte-level BPE encoding and decoding of whole texts.

A text is split by a pattern, and every piece becomes the tokens of a rank file
(``base64-bytes rank`` lines) that byte-pair merging by rank gives.  Texts repeat most of
their pieces, so each worker encodes a piece once and looks it up afterwards.  Tokens are
runs of bytes: decoding puts the bytes together again, whatever characters they split.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

#: Contractions, words, numbers and marks with a leading space, and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Encoded pieces that a worker remembers before it starts afresh.
REMEMBERED_PIECES = 400_000
#: Characters encoded in one go; a longer text is still encoded whole.
_BATCH_CHARS = 1_000_000


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it has one, else one from U+0100 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = iter(range(0x100, 0x200))
    return [chr(byte) if byte in shown else chr(next(hidden)) for byte in range(256)]


class _Table:
    """Byte strings by number, joined for many numbers at once."""

    def __init__(self, values: list[bytes]) -> None:
        self._data = np.frombuffer(b"".join(values), dtype=np.uint8)
        self.sizes = np.array([len(v) for v in values], dtype=np.int64)
        self._starts = np.cumsum(self.sizes) - self.sizes

    def join(self, numbers: np.ndarray) -> np.ndarray:
        return self._data[_spans(self._starts[numbers], self.sizes[numbers])]


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every span, on end."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ByteBpe:
    """Encoder and decoder for the content of one rank file."""

    def __init__(self, rank_lines: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        characters = byte_characters()
        shown = {token: "".join(map(characters.__getitem__, token)) for token in ranks}
        in_order = sorted(ranks, key=ranks.__getitem__)
        merges = [
            (shown[token[:cut]], shown[token[cut:]])
            for token in in_order
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        vocabulary = {shown[token]: rank for token, rank in ranks.items()}
        self._tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, cache_capacity=0))
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        size = max(ranks.values(), default=-1) + 1
        by_rank = [b""] * size
        for token, rank in ranks.items():
            by_rank[rank] = token
        self._bytes = _Table(by_rank)
        self._digits = _Table([b"%d," % rank for rank in range(size)])
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(0, dtype=np.int32)
        self._counts = np.zeros(0, dtype=np.int64)

    def _learn(self, pieces: list[str]) -> None:
        encoded = self._tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(np.array(encoded.word_ids, dtype=np.int64), minlength=len(pieces))
        self._known.update(zip(pieces, range(len(self._known), len(self._known) + len(pieces)), strict=True))
        self._ids = np.concatenate([self._ids, np.array(encoded.ids, dtype=np.int32)])
        self._counts = np.concatenate([self._counts, counts])
        self._starts = np.cumsum(self._counts) - self._counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts on end, and where each text's end."""
        split = [self._pieces(text) for text in texts]
        pieces = list(chain.from_iterable(split))
        if len(self._known) > REMEMBERED_PIECES:
            self._forget()
        if new := list(set(pieces) - self._known.keys()):
            self._learn(new)
        numbers = np.fromiter(map(self._known.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        if not len(numbers):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
        counts = self._counts[numbers]
        ids = self._ids[_spans(self._starts[numbers], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([len(s) for s in split])]
        return ids, ends

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes behind token ids; a cut-off character stays cut off."""
        return self._bytes.join(ids).tobytes()

    def digits(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, joined by commas."""
        return self._digits.join(ids)[:-1].tobytes()

    def character_spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end character of each token in its text.

        Tokens that share a character, because it was split between them, both span it.
        """
        data, sizes = self._bytes.join(ids), self._bytes.sizes[ids]
        begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        ends = np.cumsum(sizes)
        return begun[np.minimum(ends - sizes + 1, len(data))] - 1, begun[ends]


def _text_batches(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    start = size = 0
    for place, text in enumerate(texts):
        size += len(text)
        if size >= _BATCH_CHARS or place == len(texts) - 1:
            yield start, texts[start : place + 1]
            start, size = place + 1, 0


def read_rank_file(path: str) -> bytes:
    """The content of a rank file, read once where the job is built and sent with its tasks."""
    with open(path, "rb") as file:
        return file.read()


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values.astype(np.int32)))


def encode_texts(documents: DataFrame, rank_lines: bytes, with_spans: bool = False) -> DataFrame:
    """``doc_id`` and token ``ids`` of every text.

    ``with_spans`` adds ``first_char`` and ``end_char``, the characters each token covers.
    Null texts count as empty and have no tokens.  Every row is encoded, repeated ones too.
    """

    names = ["doc_id", "ids", *(["first_char", "end_char"] if with_spans else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(rank_lines)
        for batch in batches:
            for start, texts in _text_batches(batch.column("text").fill_null("").to_pylist()):
                ids, ends = coder.encode(texts)
                columns = [batch.column("doc_id").slice(start, len(texts)), _lists(ids, ends)]
                if with_spans:
                    spans = [coder.character_spans(part) for part in np.split(ids, ends[:-1])]
                    columns += [_lists(np.concatenate(part), ends) for part in zip(*spans, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode, ", ".join(["doc_id bigint", *(f"{name} array<int>" for name in names[1:])])
    )


def decode_ids(encoded: DataFrame, rank_lines: bytes) -> DataFrame:
    """``doc_id``, ``data`` and ``text`` for rows with ``doc_id`` and ``ids``.

    ``data`` holds the exact bytes.  ``text`` shows characters whose bytes are incomplete,
    as in a part of a longer token list, as U+FFFD.  Null ids count as none.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(rank_lines)
        for batch in batches:
            data = [coder.decode(np.array(ids or [], dtype=np.int64)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(data, pa.binary()), pa.array([d.decode(errors="replace") for d in data])],
                ["doc_id", "data", "text"],
            )

    return encoded.select(F.col("doc_id").cast("bigint"), "ids").mapInArrow(
        decode, "doc_id bigint, data binary, text string"
    )


def round_trip_digests(documents: DataFrame, rank_lines: bytes) -> DataFrame:
    """Encode and decode every text, and return digests instead of the tokens.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes) show whether two runs, vocabularies or
    libraries agree without storing either.  Null texts count as empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(rank_lines)
        for batch in batches:
            for start, texts in _text_batches(batch.column("text").fill_null("").to_pylist()):
                ids, ends = coder.encode(texts)
                parts = np.split(ids, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(texts)),
                        pa.array([len(part) for part in parts], pa.int64()),
                        pa.array([hashlib.sha256(coder.digits(part)).hexdigest() for part in parts]),
                        pa.array([hashlib.sha256(coder.decode(part)).hexdigest() for part in parts]),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
