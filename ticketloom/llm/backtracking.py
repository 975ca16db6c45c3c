"""Linear-time byte-pair encoding (BPE) using longest-match tokenisation with backtracking.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text on its own yields the same two tokens. The encoder picks the
longest token compatible with the previous one and backtracks if there is none. It backtracks from
each position at most once (van Antwerpen and Neubeck, 2024).
"""

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick

_TABLE_PAIRS = 1 << 18


class BacktrackingEncoder:
    """A BPE word encoder built from a vocabulary and merge rules in priority order.

    If ``end_of_word_suffix`` is set, a word's last character maps to the token with that suffix.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        # Match patterns use one symbol per base token, including end-of-word variants.
        alphabet = [text for text in vocabulary if text[1:] in ("", end_of_word_suffix)]
        symbols = {text: chr(code_point) for code_point, text in enumerate(alphabet, 1)}
        self._inner = {
            ord(text): symbol for text, symbol in symbols.items() if len(text) == 1
        }
        self._final = {
            text[0]: symbol
            for text, symbol in symbols.items()
            if text[1:] == end_of_word_suffix
        }
        patterns = {vocabulary[text]: symbol for text, symbol in symbols.items()}

        self._merge_ranks: dict[tuple[int, int], int] = {}
        self._origins = dict.fromkeys(patterns, (-1, None, None))
        for rank, (first, second) in enumerate(merges):
            left = vocabulary[first]
            right = vocabulary[second]
            merged = vocabulary[first + second]
            if (
                merged in self._origins
                or left not in self._origins
                or right not in self._origins
            ):
                raise ValueError(
                    f"merge {rank} must make a new token from two earlier ones"
                )
            # A token that earlier merges always pre-empt is unreachable, so it needs no pattern.
            if left in patterns and right in patterns and self._stay_apart(left, right):
                patterns[merged] = patterns[left] + patterns[right]
            self._merge_ranks[left, right], self._origins[merged] = rank, (
                rank,
                left,
                right,
            )

        # The automaton reports matches by end position, so reverse both the patterns and the input.
        self._matcher = ahocorasick.Automaton()
        for token, pattern in patterns.items():
            self._matcher.add_word(pattern[::-1], token)
        self._matcher.make_automaton()
        self._lengths = {token: len(pattern) for token, pattern in patterns.items()}
        self._next_shorter = {
            token: self._longest_matches(pattern[:-1]).get(len(pattern) - 2)
            for token, pattern in patterns.items()
        }
        # The pair-compatibility table is too large to precompute, so cache results on demand.
        self._compatible = lru_cache(_TABLE_PAIRS)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Return the BPE token IDs for a non-empty word."""
        candidates = self._longest_matches(
            word[:-1].translate(self._inner) + self._final[word[-1]]
        )
        lengths = self._lengths
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        tokens, offset_from_end = [], len(word) - 1
        while offset_from_end >= 0:
            token = candidates[offset_from_end]
            if token is None:
                offset_from_end += lengths[tokens.pop()]
                continue
            candidates[offset_from_end] = next_shorter[token]
            if not tokens or is_compatible(tokens[-1], token):
                tokens.append(token)
                offset_from_end -= lengths[token]
        return tokens

    def _longest_matches(self, symbols: str) -> dict[int, int]:
        """Map each position, counted from the end, to the longest token that starts there."""
        return dict(reversed(list(self._matcher.iter(symbols[::-1]))))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undo their merges, latest first, checking for a higher-priority merge across the boundary.
        """
        rank_limit = math.inf
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the boundary merge has priority here.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False
