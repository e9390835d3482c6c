"""Heuristic labeling functions that vote on whether a text is toxic. Each one may be noisy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.lexicons import find_terms, rate_per_hit, split_words

# Common English abusive terms by category. Terms in other languages are mined from labelled texts.
LEXICONS = {
    "dullness": "idiot idiot* moron moron* stupid stupid* imbecile cretin dumb dumbass".split(),
    "contempt": "loser losers pathetic worthless clown clowns coward cowards freak jerk".split(),
    "disgust": "disgusting scum scumbag trash filth filthy vermin repulsive".split(),
    "profanity": "fuck fuck* shit shitty bullshit bitch bitch* bastard bastards asshol*".split(),
}

# RE2 patterns for abusive language that the lexicons miss.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|stupid|ugly|disgrace)",
    "threat": r"(?i)\b(?:i(?:'ll| will)|gonna) (?:kill|hurt|destroy) you\b|\bkill yourself\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|nobody likes you|i hate you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|[i1]d[1!][o0]t)",
}

# Labeling functions over all lexicons combined: (minimum hits, minimum hits per 100 words).
_INTENSITY_THRESHOLDS = {"repeated": (2, 0.2), "sustained": (2, 0.5), "dense": (1, 0.9)}
# Minimum hit rate for a single lexicon to vote, so one match does not flag a long document.
_MIN_RATE = 0.1


class LabelingFunctions:
    """One labeling function per lexicon and pattern, plus a few for overall abuse intensity."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.names = [*lexicons, *patterns, *_INTENSITY_THRESHOLDS]
        self.terms = [term for lexicon in lexicons.values() for term in lexicon]
        self._sizes = [len(lexicon) for lexicon in lexicons.values()]
        self._patterns = list(patterns.values())

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the label matrix: a row per text, a column per function, and 1 for toxic."""
        words = split_words(texts)
        hits = find_terms(words, self.terms)
        rates = np.zeros((len(texts), len(self._sizes)))
        lexicon_idx = np.repeat(np.arange(len(self._sizes)), self._sizes)[hits.term]
        np.add.at(rates, (hits.text, lexicon_idx), rate_per_hit(words)[hits.text])
        matches = (
            pc.match_substring_regex(texts, pattern) for pattern in self._patterns
        )
        hit_count = np.bincount(hits.text, minlength=len(texts))
        hit_rate = rates.sum(axis=1)
        intensity_votes = [
            (hit_count >= min_hits) & (hit_rate >= min_rate)
            for min_hits, min_rate in _INTENSITY_THRESHOLDS.values()
        ]
        votes = np.column_stack(
            [rates >= _MIN_RATE, *map(np.array, matches), *intensity_votes]
        )
        return votes.astype(int)
