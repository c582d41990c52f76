"""Byte-level BPE vocabularies in the ``tiktoken`` rank file format.

A rank file lists tokens by rank, which is also the token ID. It has no explicit merge rules: any
two adjacent tokens whose concatenation is a token can merge, lowest rank first and leftmost on
ties. However, a token always forms through the same merge sequence, in context or in isolation.
Each token therefore comes from only one pair, which is recovered by encoding the token's own bytes.
"""

import base64
from collections.abc import Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.errors import PlaytallyError
from playtally.llm.arrays import to_list_array, counts_to_offsets

NO_TOKEN = -1


def _find_last_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """Return the pair of IDs that merges into ``token``, or None if merging never produces it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined_pairs = (left + right for left, right in pairwise(parts))
        candidates = [
            (ranks[part], i) for i, part in enumerate(joined_pairs) if part in ranks
        ]
        if not candidates:
            return None
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class RankedVocabulary:
    """A vocabulary indexed by rank, with the merge pair that produces each token.

    ``doubled`` holds the IDs of tokens merged from two identical tokens, and ``undercut`` the IDs
    of tokens that merge into a lower-ranked token. ``whole_words`` maps the bytes of multi-byte
    tokens that no merge produces to their IDs.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        byte_tokens = [bytes([byte]) for byte in range(256)]
        if len(set(ranks.values())) < len(ranks) or not all(
            byte in ranks for byte in byte_tokens
        ):
            raise PlaytallyError(
                "A rank file needs distinct ranks and a token for every byte."
            )
        self.byte_ids = np.array([ranks[byte] for byte in byte_tokens], np.int32)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(1 + max(tokens_by_rank))), pa.binary()
        )

        pairs_by_rank = {
            rank: _find_last_merge(token, ranks)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        merges = sorted((*pair, rank) for rank, pair in pairs_by_rank.items() if pair)
        self.whole_words = {
            tokens_by_rank[rank]: rank
            for rank, pair in pairs_by_rank.items()
            if not pair
        }
        self.doubled = {rank for left, right, rank in merges if left == right}
        self.undercut = {part for *pair, rank in merges for part in pair if part > rank}
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = np.append(_pack_pair_keys(left, right), np.iinfo(np.int64).max)
        self._merged = np.append(merged, np.int32(NO_TOKEN))

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each pair, or ``NO_TOKEN`` if the pair has no merge."""
        keys = _pack_pair_keys(left, right)
        indices = self._pairs.searchsorted(keys)
        return np.where(self._pairs[indices] == keys, self._merged[indices], NO_TOKEN)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of IDs to bytes, or to null if it is null or contains an unknown ID."""
        flat_ids = ids.flatten().fill_null(NO_TOKEN).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(
            to_list_array(self._tokens.take(masked_ids), offsets), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)


@cache
def read_rank_file(path: str | Path) -> RankedVocabulary:
    """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
    entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    try:
        ranks = {
            base64.b64decode(token, validate=True): int(rank) for token, rank in entries
        }
    except ValueError as error:
        raise PlaytallyError(f"{path} is not a rank file.") from error
    return RankedVocabulary(ranks)
