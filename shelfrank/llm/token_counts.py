"""Exact token counting that runs BPE merges only where needed.

A vocabulary string does not always encode to one token, since the merges may segment it
differently. Each one is therefore encoded up front, and those that map to their own id form a
single-token lookup table. Texts are split at boundaries no piece can span. Pre-tokens in the table
count as 1, and the rest are deduplicated and encoded once per batch. No shuffle is required.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfrank.llm.arrays import iter_row_slices
from shelfrank.llm.columns import CHUNK_BYTES, Arrays, with_arrow_columns
from shelfrank.llm.vocabulary import SPACE_MARK, Vocabulary

# Serialized protobuf `normalizer_spec { add_dummy_prefix: false }`; appended fields take precedence.
NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


def _part_encoder(vocabulary: Vocabulary) -> SentencePieceProcessor:
    """Build a tokenizer that adds no leading space, for encoding mid-text fragments."""
    return SentencePieceProcessor(
        model_proto=vocabulary.model + NO_DUMMY_PREFIX_PROTO, num_threads=1
    )


def find_single_token_pieces(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary pieces that encode to exactly their own token id."""
    ids = np.flatnonzero(vocabulary.is_text)
    pieces = vocabulary.spellings.take(ids)
    encoded = _part_encoder(vocabulary).encode(pieces.to_pylist())
    return pieces.filter(
        [tokens == [piece_id] for tokens, piece_id in zip(encoded, ids.tolist())]
    )


class _TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._whole_tokens = find_single_token_pieces(vocabulary)

    @cached_property
    def _encoder(self) -> SentencePieceProcessor:
        return _part_encoder(self._vocabulary)

    def __call__(self, texts: pa.Array) -> Arrays:
        pre_tokens = self._vocabulary.pre_tokens(
            pc.replace_substring(texts, SPACE_MARK, " ")
        )
        text_indices = pre_tokens.texts()
        totals = np.zeros((2, len(texts)))
        for chunk in iter_row_slices(pre_tokens.cuts, 2 * CHUNK_BYTES):
            strings, inverse = pre_tokens.distinct(chunk)
            is_single_token = pc.is_in(strings, self._whole_tokens).to_numpy(
                zero_copy_only=False
            )
            token_counts = np.ones(len(strings))
            encoded = self._encoder.encode(strings.filter(~is_single_token).to_pylist())
            token_counts[~is_single_token] = np.fromiter(map(len, encoded), float)
            for total, counts in zip(totals, (token_counts, is_single_token)):
                total += np.bincount(text_indices[chunk], counts[inverse], len(texts))
        return totals.astype(np.int64)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, excluding BOS and EOS tokens.

    ``n_whole_tokens`` is the number counted by lookup, without BPE merges. Null and empty texts
    count as 0, and special-token strings are treated as ordinary text. Rows are counted
    independently and never truncated, so each text must fit in task memory.
    """
    schema = "n_tokens long, n_whole_tokens long"
    return with_arrow_columns(
        docs, _TokenCounter(vocabulary), schema, F.make_valid_utf8("text")
    )
