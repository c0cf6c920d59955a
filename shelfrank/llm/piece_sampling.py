"""Sample and decode SentencePiece segmentations for subword regularization (Kudo, 2018).

A segmentation is sampled in proportion to the product of its piece weights, using forward-filtering
backward-sampling: the forward pass sums the weights of all paths to each boundary, and the backward
pass samples one piece at a time. Each random draw is a hash of the seed, the row key and the text
position, so results are deterministic across partitions, batches and retries. No shuffle is needed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import lengths_to_bounds, pack, iter_row_slices, unpack
from shelfrank.llm.columns import CHUNK_BYTES, Arrays, with_arrow_columns
from shelfrank.llm.lattice import Lattice, PieceTrie
from shelfrank.llm.vocabulary import Vocabulary
from shelfrank.llm.words import GOLDEN_RATIO, mix

BYTE_PENALTY = 10.0


def piece_log_weights(vocabulary: Vocabulary, alpha: float) -> np.ndarray:
    """Return each piece's log probability scaled by ``alpha``, penalizing byte fallback pieces.

    Unigram model scores are already log probabilities. A BPE model only has integer ranks, so its
    pieces are assigned Zipf probabilities in vocabulary order.
    """
    scores = vocabulary.scores[vocabulary.is_text]
    if (scores == np.round(scores)).all():
        zipf_weights = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    weights = np.full(len(vocabulary), alpha * scores.min() - BYTE_PENALTY)
    weights[vocabulary.is_text] = alpha * scores
    return weights


def _sample_edges(
    edges: np.ndarray, edge_probs: np.ndarray, counters: np.ndarray
) -> np.ndarray:
    """Sample one incoming edge per node by inverse CDF, using hashed ``counters`` as the draws.

    ``edges`` holds each node's first edge and is updated in place.
    """
    draws = (mix(counters) >> 11) * 2.0**-53
    pending = np.arange(len(edges))
    while len(pending):
        draws -= edge_probs[edges[pending]]
        pending = pending[draws >= 0]
        draws = draws[draws >= 0]
        edges[pending] += 1
    return edges


def _sample(
    vocabulary: Vocabulary,
    trie: PieceTrie,
    weights: np.ndarray,
    texts: pa.Array,
    seeds: pa.Array,
) -> Arrays:
    tokens = vocabulary.pre_tokens(texts)
    text_idx = tokens.texts()
    counter_bases = seeds.to_numpy().view(np.uint64) - tokens.text_bounds[:-1].view(
        np.uint64
    )
    piece_ending_at = np.full(len(tokens.data) + 1, -1, np.int32)
    for chunk in iter_row_slices(tokens.cuts, 2 * CHUNK_BYTES):
        strings, inverse = tokens.distinct(chunk)
        lattice = Lattice(trie, strings)
        nodes = lattice.last_nodes[inverse]
        ends = tokens.cuts[1:][chunk].copy()
        token_bases = counter_bases[text_idx[chunk]]
        for band, edge_probs in lattice.backward_chances(weights):
            # Each node's last edge absorbs any probability mass lost to rounding.
            edge_probs[band.edge_bounds[1:] - 1] = np.inf
            first_node = band.columns[0]
            active = np.flatnonzero(nodes >= first_node)
            while len(active):
                positions = ends[active]
                counters = (
                    token_bases[active] + positions.view(np.uint64)
                ) * GOLDEN_RATIO
                edges = band.edge_bounds[nodes[active] - first_node]
                edges = _sample_edges(edges, edge_probs, counters)
                piece_ending_at[positions] = pieces = band.pieces[edges]
                nodes[active] = sources = band.sources[edges]
                ends[active] = positions - vocabulary.lengths[pieces]
                active = active[sources >= first_node]
    ends = np.flatnonzero(piece_ending_at >= 0)
    bounds = np.searchsorted(ends, tokens.text_bounds, "right")
    offsets = pa.array(bounds, pa.int32())
    ids = pa.ListArray.from_arrays(offsets, piece_ending_at[ends], mask=texts.is_null())
    return ids, np.diff(bounds)


def sample_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of the full text, and its length ``n_pieces``.

    ``alpha`` = 0 samples segmentations uniformly, and higher values favor the most likely ones.
    Change ``seed`` for each epoch. Rows with the same key and text get the same pieces, including
    rows with null keys. A null text gives null ids and an empty text an empty array, both with a
    count of 0. Each text must fit in one task. A pre-token of any length is sampled from its full
    lattice, but is processed one byte at a time.
    """
    weights = piece_log_weights(vocabulary, alpha)
    sample = partial(_sample, vocabulary, PieceTrie(vocabulary), weights)
    row_seed = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    output_schema = "piece_ids array<int>, n_pieces long"
    return with_arrow_columns(docs, sample, output_schema, F.col("text"), row_seed)


def _decode_ids(spellings: pa.Array, ids: pa.Array) -> Arrays:
    data, piece_bounds = unpack(spellings.take(ids.flatten()))
    bounds = piece_bounds[
        lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
    ]
    has_prefix = np.diff(bounds) > 0
    has_prefix[has_prefix] = data[bounds[:-1][has_prefix]] == ord(" ")
    texts = pack(
        np.delete(data, bounds[:-1][has_prefix]), bounds - lengths_to_bounds(has_prefix)
    )
    return [pc.if_else(ids.is_valid(), texts, None)]


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the byte-exact text reconstructed from ``piece_ids``.

    A null array decodes to null. Control ids and null ids are skipped, and an out-of-vocabulary id
    raises an error.
    """
    decode = partial(_decode_ids, vocabulary.spellings)
    decoded = with_arrow_columns(df, decode, "decoded binary", F.col("piece_ids"))
    return decoded.withColumn("decoded", F.col("decoded").cast("string"))
