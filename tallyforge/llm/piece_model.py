"""Array-backed SentencePiece vocabularies for vectorised lookups over batches of words."""

import struct
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyforge.llm.arrays import GOLDEN

SPACE_SYMBOL = "▁"

# Protobuf field numbers and enum values of the SentencePiece model format.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class Piece(NamedTuple):
    text: str
    score: float
    kind: int = NORMAL


class PieceModel:
    """A lossless vocabulary with byte fallback for unknown characters and no text normalisation.

    A piece's id is its index in `pieces`. If `merges` is true, the scores are BPE merge
    priorities; otherwise they are unigram log probabilities.
    """

    def __init__(
        self, pieces: Sequence[Piece], merges: bool, dummy_prefix: bool = True
    ) -> None:
        self.merges = merges
        self.dummy_prefix = dummy_prefix
        self.scores = np.array([piece.score for piece in pieces])
        self.texts = [
            text.replace(SPACE_SYMBOL, " ") if kind == NORMAL else ""
            for text, _, kind in pieces
        ]
        self.lengths = np.array([len(text) for text in self.texts])
        self.hashes = np.array([substring_hash(text) for text in self.texts], np.uint64)
        normal_ids = np.flatnonzero(self.lengths)
        self._ids_by_key = normal_ids[np.argsort(self.hashes[normal_ids])].astype(
            np.int32
        )
        self._keys = self.hashes[self._ids_by_key]

        byte_ids = {
            int(piece.text[1:-1], 16): piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind == BYTE
        }
        if len(byte_ids) != 256:
            raise ValueError("The vocabulary needs a piece for every byte.")
        self.byte_ids = np.array([byte_ids[value] for value in range(256)], np.int32)
        surfaces = [text.encode() for text in self.texts]
        self.joined_bytes = np.zeros((256, 256), bool)
        self.joined_bytes[:, 0x80:0xC0] = True
        for surface in surfaces:
            self.joined_bytes[list(surface[:-1]), list(surface[1:])] = True
        for value, piece_id in byte_ids.items():
            surfaces[piece_id] = bytes([value])
        self.surfaces = pa.array(surfaces, pa.binary())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each substring hash, or -1 if there is no match."""
        indices = np.minimum(np.searchsorted(self._keys, hashes), len(self._keys) - 1)
        return np.where(self._keys[indices] == hashes, self._ids_by_key[indices], -1)


def substring_hash(text: str) -> int:
    """Compute a polynomial rolling hash of the code points, so substring hashes can be combined."""
    value = 0
    for character in text:
        value = (value * int(GOLDEN) + ord(character) + 1) % 2**64
    return value


def read_piece_model(model_file: str) -> PieceModel:
    """Read a unigram or BPE `.model` file, rejecting models that normalise their input."""
    fields = list(_fields(Path(model_file).read_bytes()))
    trainer, normalizer = (
        dict(_fields(dict(fields)[field_number]))
        for field_number in (TRAINER, NORMALIZER)
    )
    pieces = [
        Piece(
            proto[PIECE_TEXT].decode(),
            proto.get(PIECE_SCORE, 0.0),
            proto.get(PIECE_KIND, NORMAL),
        )
        for proto in (
            dict(_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        )
    ]
    model_type = trainer.get(MODEL_TYPE, UNIGRAM)
    if normalizer.get(CHARACTER_MAP) or normalizer.get(SQUEEZE_SPACES, True):
        raise ValueError("Models that normalise their input are not supported.")
    has_unsupported_pieces = any(
        piece.kind in (USER_DEFINED, UNUSED) for piece in pieces
    )
    if (
        model_type not in (UNIGRAM, BPE)
        or trainer.get(SPACE_AS_SUFFIX)
        or has_unsupported_pieces
    ):
        raise ValueError("Only plain unigram and BPE models are supported.")
    return PieceModel(
        pieces, model_type == BPE, bool(normalizer.get(DUMMY_PREFIX, True))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield the number and value of each varint, float or length-delimited protobuf field."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 5:
            (value,), offset = struct.unpack_from("<f", message, offset), offset + 4
        else:
            value, offset = _read_varint(message, offset)
            if tag & 7 == 2:
                value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset
