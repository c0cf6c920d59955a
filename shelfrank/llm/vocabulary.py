"""SentencePiece vocabulary loading and pre-tokenization at boundaries no piece can span."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shelfrank.llm.arrays import lengths_to_bounds, pack, rows_of, unpack

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


@dataclass(frozen=True)
class PreTokens:
    """Concatenated texts, each with the tokenizer's leading space, and their pre-token offsets."""

    data: np.ndarray
    text_bounds: np.ndarray
    cuts: np.ndarray

    def distinct(self, tokens: slice) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode a slice of pre-tokens, returning the distinct strings and indices."""
        encoded = pack(
            self.data, self.cuts[tokens.start : tokens.stop + 1]
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def texts(self) -> np.ndarray:
        """Return the index of the text that each pre-token belongs to."""
        return rows_of(np.searchsorted(self.cuts, self.text_bounds))


class Vocabulary:
    """The vocabulary of a lossless SentencePiece model (byte fallback, no normalization).

    ``spellings`` maps each id to its bytes, using plain spaces. Control ids map to empty bytes.
    """

    def __init__(self, model: bytes):
        self.model = model
        processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        self.scores = np.array(processor.get_score(ids))
        self.is_byte = np.array(processor.is_byte(ids))
        special = [
            processor.is_control(ids),
            processor.is_unknown(ids),
            processor.is_unused(ids),
        ]
        self.is_text = ~self.is_byte & ~np.any(special, axis=0)

        probe = " ﬁ  A\t① "
        normalized = processor.normalize(probe).replace(SPACE_MARK, " ")
        if not self.is_byte.any() or normalized != f" {probe}":
            raise ValueError(
                "Expected a model with byte fallback, a leading space and no folding"
            )

        piece_bytes = [b""] * len(ids)
        for piece_id, piece in enumerate(processor.id_to_piece(ids)):
            if self.is_byte[piece_id]:
                piece_bytes[piece_id] = bytes([int(piece.strip("<>"), 16)])
            elif self.is_text[piece_id]:
                piece_bytes[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        self.spellings = pa.array(piece_bytes, pa.binary())

        data, bounds = unpack(self.spellings)
        self.lengths = np.diff(bounds)
        in_same_piece = np.diff(rows_of(bounds)) == 0
        self._can_part = np.tile(~_is_utf8_continuation(np.arange(256)), (256, 1))
        self._can_part[data[:-1][in_same_piece], data[1:][in_same_piece]] = False

    def __len__(self) -> int:
        return len(self.spellings)

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Split texts between characters that are never adjacent within a vocabulary piece.

        Every segmentation has a boundary there, so pre-tokens can be processed independently.
        """
        data, bounds = unpack(texts)
        is_nonempty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][is_nonempty], ord(" "))
        bounds = bounds + lengths_to_bounds(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_part.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[bounds] = True
        return PreTokens(data, bounds, np.flatnonzero(is_boundary))


@cache
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return Vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )
