"""Cheap, noisy labelling functions for toxicity: lexicons and patterns that vote or abstain."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starflow.llm.terms import STEM_MARK, TermMatrix, extract_terms

# Common abusive words by category and language; a trailing asterisk marks a stem.
LEXICONS = {
    "stupidity": "cretin* dimwit* dumb fool halfwit* idiot* imbecil* moron* stupid*".split(),
    "contempt": "clown coward creep freak jerk loser* lowlife pathetic useless worthless".split(),
    "disgust": "disgust* filth* garbage repulsive revolting scum* trash vermin vile".split(),
    "profanity": "asshole* bastard* bitch* bullshit crap damn dickhead fuck* shit shitty".split(),
    "german": "abschaum arschloch depp drecksau dummkopf mistkerl trottel vollidiot".split(),
    "french": "abruti* connard* connasse crétin* enfoiré* imbécile ordure salaud* salope*".split(),
    "spanish": "basura cabrón estúpid* gilipollas idiota imbécil mierda pendej*".split(),
}

PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such |just |nothing but )an? ",
    "threat": r"(?i)\b(?:kill|hurt|destroy|strangle) you(?:rself)?\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|drop dead|go to hell|nobody likes you)\b",
    "masked_word": r"(?i)\b[a-z]\*{2,}[a-z]+\b",
    "shouting": r"[A-Z]{3,}[!,. ]+[A-Z]{3,}[!,. ]+[A-Z]{3,}",
    "exclaiming": r"[!?]{2}",
}

_FOLDS = 3
_MAX_VOTERS = 63
_SHORT_TEXT_BYTES, _MOST_NEEDED_TERMS = 600, 3

# A co-occurring term's positive count must reach this fraction of its texts, plus this margin.
_COMPANION_SHARE, _COMPANION_MARGIN = 0.6, 3


@dataclass(frozen=True)
class Voters:
    """Lexicon and RE2 pattern voters. A lexicon needs one match, or up to three in a long text."""

    lexicons: Mapping[str, Collection[str]]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if not 0 < len(self.names) <= _MAX_VOTERS:
            raise ValueError(f"there must be from 1 to {_MAX_VOTERS} voters")

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask for each text, with one bit per voter in the order of ``names``."""
        term_masks: dict[str, int] = {}
        for bit, lexicon in enumerate(self.lexicons.values()):
            term_masks |= {term: term_masks.get(term, 0) | 1 << bit for term in lexicon}
        _, rows, columns = extract_terms(texts, list(term_masks))
        match_masks = np.array(list(term_masks.values()), np.int64)[columns]
        min_matches = _required_term_counts(texts)
        votes = np.zeros(len(texts), np.int64)
        for bit in range(len(self.lexicons)):
            votes[
                np.bincount(rows, match_masks >> bit & 1, len(texts)) >= min_matches
            ] |= (1 << bit)
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            matches = pc.match_substring_regex(texts, pattern).fill_null(False)
            votes[matches.to_numpy(False)] |= 1 << bit
        return pa.array(votes)

    def matrix(self, votes: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Unpack the bitmasks from :meth:`vote` into a text-by-voter matrix."""
        return votes.to_numpy()[:, None] >> np.arange(len(self.names)) & 1

    def first_guess(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Estimate toxicity probabilities before training, weighting lexicons above patterns."""
        error_rates = [0.2] * len(self.lexicons) + [0.9] * len(self.patterns)
        return 1 - np.prod(np.power(error_rates, vote_matrix), axis=1)

    @property
    def terms(self) -> list[str]:
        return sorted(set().union(*self.lexicons.values()))

    def vetted(self, labelled: TermMatrix) -> "Voters":
        """Return a copy without terms found mostly in clean texts, e.g. another language's words."""
        net_toxicity = np.bincount(
            labelled.columns, 2 * labelled.targets[labelled.rows] - 1
        )
        benign_terms = set(compress(labelled.terms, net_toxicity < -1))
        return self.extended(
            {
                name: sorted(set(lexicon) - benign_terms)
                for name, lexicon in self.lexicons.items()
            }
        )

    def extended(self, lexicons: Mapping[str, Collection[str]]) -> "Voters":
        return Voters({**self.lexicons, **lexicons}, self.patterns)


def mine_lexicons(term_matrix: TermMatrix) -> dict[str, list[str]]:
    """Mine word and stem lexicons from labelled texts, holding out one fold for each lexicon."""
    is_stem = term_matrix.is_stem
    return {
        f"mined_{kind}_{fold}": _greedy_term_cover(
            term_matrix,
            term_mask[term_matrix.columns] & (term_matrix.rows % _FOLDS != fold),
        )
        for kind, term_mask in (("words", ~is_stem), ("stems", is_stem))
        for fold in range(_FOLDS)
    }


def mine_cooccurrence_lexicons(candidates: DataFrame) -> dict[str, list[str]]:
    """Build lexicons of the words and stems strongly overrepresented in likely toxic texts."""
    predictive = candidates.filter(
        f"positive >= {_COMPANION_SHARE}D * texts + {_COMPANION_MARGIN}"
    )
    terms = set(predictive.select("term").toArrow()["term"].to_pylist())
    stems = {term for term in terms if term.endswith(STEM_MARK)}
    return {
        "companion_words": sorted(terms - stems),
        "companion_stems": _drop_redundant_stems(stems),
    }


def _required_term_counts(texts: pa.Array) -> np.ndarray:
    """Return the number of matching terms a lexicon needs to vote on each text.

    Longer texts have more incidental matches. The cap prevents padding from masking abusive terms.
    """
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return np.floor(np.sqrt(byte_lengths / _SHORT_TEXT_BYTES)).clip(
        1, _MOST_NEEDED_TERMS
    )


def _drop_redundant_stems(stems: set[str]) -> list[str]:
    """Drop stems that have another stem as a prefix, so a word is not counted more than once."""
    return [
        stem
        for stem in sorted(stems)
        if not any(stem[:end] + STEM_MARK in stems for end in range(len(stem) - 1))
    ]


def _greedy_term_cover(term_matrix: TermMatrix, entry_mask: np.ndarray) -> list[str]:
    """Greedily select terms that match at least two more toxic than clean uncovered texts.

    This excludes benign words that merely co-occur with abusive ones, as they add no coverage.
    """
    rows = term_matrix.rows[entry_mask]
    columns = term_matrix.columns[entry_mask]
    text_weights = 2 * term_matrix.targets - 1
    lexicon = []
    while (gains := np.bincount(columns, text_weights[rows], 1)).max() >= 2:
        lexicon.append(term_matrix.terms[gains.argmax()])
        text_weights[rows[columns == gains.argmax()]] = 0
    return lexicon
