"""Trie-based BPE that encodes each shared word prefix only once.

A string's encoding is the encoding of a shorter prefix plus one token. It is therefore enough to
track the last token of each prefix, which can be derived from those of shorter prefixes. A
depth-first traversal keeps this state only for the current path.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.bpe.vocabulary import Vocabulary
from tillbook.llm.common.ragged import (
    unpack_binary_array,
    lengths_to_offsets,
    concat_ranges,
)

_NO_WORD = -1


@dataclass(frozen=True)
class Trie:
    """Non-root nodes in depth-first order: depth, byte label and index of any word ending there."""

    depths: np.ndarray
    labels: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Trie":
        """Build a trie by inserting distinct, non-empty words in sorted order.

        Each word adds one node per byte after its common prefix with the previous word.
        """
        sort_order = pc.sort_indices(words).to_numpy()
        data, offsets = unpack_binary_array(words.take(sort_order))
        lengths = np.diff(offsets)
        depths = concat_ranges(1, lengths)
        previous_length = np.repeat(np.append(0, lengths[:-1]), lengths)
        previous_byte = data[np.arange(len(data)) - previous_length]
        is_mismatch = (depths > previous_length) | (data != previous_byte)
        cumulative_mismatches = lengths_to_offsets(is_mismatch)
        is_new_node = cumulative_mismatches[1:] > np.repeat(
            cumulative_mismatches[offsets[:-1]], lengths
        )
        word_indices = np.full(len(data), _NO_WORD)
        word_indices[offsets[1:] - 1] = sort_order
        return cls(depths[is_new_node], data[is_new_node], word_indices[is_new_node])


class TrieEncoder:
    """BPE encoder exactly equivalent to applying merges in rank order, each from left to right."""

    def __init__(self, vocabulary: Vocabulary):
        self._ids = np.array(vocabulary.ids)
        self._sizes = [len(token_bytes) for token_bytes in vocabulary.spellings]
        self._never = sentinel_rank = len(self._sizes)

        merges_by_right = defaultdict(dict)
        # As a token is built, its rightmost subtoken grows from a single byte to the full token.
        # Record each subtoken with the rank of the merge that replaces it.
        self._right_edges = [((byte, sentinel_rank),) for byte in range(256)]
        for token, (left, right) in enumerate(vocabulary.merges, 256):
            merges_by_right[right][left] = token
            inherited_edges = self._right_edges[right][:-1]
            self._right_edges.append(
                (*inherited_edges, (right, token), (token, sentinel_rank))
            )
        self._merged_with = [
            merges_by_right.get(token) for token in range(sentinel_rank)
        ]

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct, non-empty words into a flat array of token IDs and per-word offsets."""
        trie = Trie.of(words)
        reversed_tokens, end_offsets = self._walk(trie)
        input_order = np.argsort(trie.words[trie.words != _NO_WORD])
        counts = np.diff(end_offsets, prepend=0)[input_order]
        tokens = reversed_tokens[::-1][
            concat_ranges(len(reversed_tokens) - end_offsets[input_order], counts)
        ]
        return self._ids[tokens], lengths_to_offsets(counts)

    def _walk(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's reversed tokens and their end offsets, in traversal order."""
        token_lengths = self._sizes
        sentinel_rank = self._never
        merges_by_right = self._merged_with
        right_edges = self._right_edges
        last_token = [0] * (int(trie.depths.max()) + 1)
        tokens, end_offsets = [], []
        nodes = zip(
            trie.depths.tolist(),
            trie.labels.tolist(),
            (trie.words != _NO_WORD).tolist(),
        )
        for depth, token, is_word_end in nodes:
            # Starting from the new byte, keep merging with a rightmost subtoken of the preceding
            # prefix while that merge ranks before the one that would replace the subtoken.
            start = depth - 1
            while start and (merges_by_left := merges_by_right[token]):
                for subtoken, replacement_rank in right_edges[last_token[start]]:
                    merge_rank = merges_by_left.get(subtoken, sentinel_rank)
                    if merge_rank < replacement_rank:
                        break
                else:
                    break
                token = merge_rank
                start = depth - token_lengths[merge_rank]
            last_token[depth] = token

            if is_word_end:
                while depth:
                    tokens.append(last_token[depth])
                    depth -= token_lengths[last_token[depth]]
                end_offsets.append(len(tokens))
        return np.array(tokens), np.array(end_offsets)
