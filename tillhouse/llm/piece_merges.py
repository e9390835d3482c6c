"""Determine which pieces of a byte-pair encoding (BPE) vocabulary can be adjacent in its output."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cache, lru_cache

# The symbol at one end of a partially merged piece, and the lowest merge score during that stage.
_Stage = tuple[str, float]

_PAIR_CACHE_SIZE = 1 << 18


def build_pair_validator(
    vocab: dict[int, str], scores: Sequence[float]
) -> Callable[[int, int], bool]:
    """Build a predicate for whether BPE encodes two concatenated pieces as the same two pieces.

    Ids missing from `vocab`, such as that of an unknown character, never merge.
    """
    score_by_piece = {piece: scores[piece_id] for piece_id, piece in vocab.items()}

    @cache
    def trace_merges(piece_id: int) -> tuple[list[_Stage], list[_Stage]] | None:
        """Return the stages of a piece's left and right ends, or None if BPE cannot produce it."""
        symbols = list(vocab[piece_id])
        left = [(symbols[0], math.inf)]
        right = [(symbols[-1], math.inf)]
        while len(symbols) > 1:
            pair_scores = [
                score_by_piece.get(a + b, -math.inf)
                for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(pair_scores)
            if best_score == -math.inf:
                return None
            idx = pair_scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            for history, symbol in ((left, symbols[0]), (right, symbols[-1])):
                history[-1] = history[-1][0], min(history[-1][1], best_score)
                if symbol != history[-1][0]:
                    history.append((symbol, math.inf))
        left[-1] = right[-1] = symbols[0], -math.inf
        return left, right

    @lru_cache(_PAIR_CACHE_SIZE)
    def is_valid_pair(left_id: int, right_id: int) -> bool:
        if right_id in vocab and not trace_merges(right_id):
            return False
        if left_id not in vocab or right_id not in vocab:
            return True
        # Replay both pieces' merges, highest score first and leftmost on a tie. The two boundary
        # symbols merge with each other if that takes priority over each side's pending merges.
        suffixes = iter(trace_merges(left_id)[1])
        prefixes = iter(trace_merges(right_id)[0])
        (suffix, suffix_score), (prefix, prefix_score) = next(suffixes), next(prefixes)
        while True:
            boundary_score = score_by_piece.get(suffix + prefix, -math.inf)
            if boundary_score > suffix_score and boundary_score >= prefix_score:
                return False
            if suffix_score == prefix_score == -math.inf:
                return True
            if suffix_score >= prefix_score:
                suffix, suffix_score = next(suffixes)
            else:
                prefix, prefix_score = next(prefixes)

    return is_valid_pair
