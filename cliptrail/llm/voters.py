"""Cheap, noisy labelling functions for toxicity: lexicons and patterns that vote toxic or abstain.

A term is either a lowercase word or a stem followed by a `*` wildcard, which matches all longer
words with that prefix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cliptrail.llm import blocks as B

STEM_LENGTHS = (4, 5, 6, 7)
# Non-ASCII punctuation to trim, since the tokenizer leaves it attached to words.
_UNICODE_PUNCTUATION = "“”„‘’‚«»‹›¿¡…—–"


class Matches(NamedTuple):
    """The distinct words in each text that match a term.

    Each word's weight is (1 + ln(occurrences)) / sqrt(number of words in the text).
    `terms[form, word]` is the index of the term matched by the word or one of its stems, or -1.
    """

    text: np.ndarray
    weight: np.ndarray
    terms: np.ndarray

    def by_term(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct (text, term) pairs and the total word weight of each."""
        form_idx, word_idx = np.nonzero((self.terms >= 0) & (self.weight > 0))
        text_idx, term_idx, pair_idx = B.distinct_pairs(
            self.text[word_idx], self.terms[form_idx, word_idx]
        )
        return (
            text_idx,
            term_idx,
            np.bincount(pair_idx, self.weight[word_idx]).astype(float),
        )


class TokenizedTexts:
    """A block of valid UTF-8 texts, tokenized once and shared by all voters and features."""

    def __init__(self, texts: pa.Array):
        self.strings = texts.cast(pa.string())
        self.words = B.Words.of(texts, B.PLAIN_WORD_PATTERN)
        vocabulary = self.words.vocabulary.cast(pa.string())
        self.spellings = pc.utf8_lower(pc.utf8_trim(vocabulary, _UNICODE_PUNCTUATION))
        self.lengths, self.owners = np.diff(self.words.bounds), B.owners(
            self.words.bounds
        )

    def __len__(self) -> int:
        return len(self.strings)

    def matches(self, terms: Sequence[str]) -> Matches:
        block_terms, codes = self._terms
        term_idx = (
            pc.index_in(block_terms, pa.array(terms, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        term_idx = np.append(term_idx, -1)[codes]
        positions = np.flatnonzero((term_idx >= 0).any(axis=0)[self.words.codes])
        text_idx, word_idx, pair_idx = B.distinct_pairs(
            self.owners[positions], self.words.codes[positions]
        )
        weights = (1 + np.log(np.bincount(pair_idx))) / np.sqrt(self.lengths[text_idx])
        return Matches(text_idx, weights, term_idx[:, word_idx])

    @cached_property
    def _terms(self) -> tuple[pa.Array, np.ndarray]:
        """The block's distinct terms, and the term index of each word and stem (-1 if none)."""
        word_lengths = pc.utf8_length(self.spellings)
        forms = [self.spellings]
        for stem_length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(self.spellings, stem_length, 2**31, "*")
            forms.append(pc.if_else(pc.greater(word_lengths, stem_length), stems, None))
        encoded = pa.concat_arrays(forms).dictionary_encode()
        return encoded.dictionary, encoded.indices.fill_null(-1).to_numpy().reshape(
            len(forms), -1
        )


@dataclass(frozen=True)
class Lexicon:
    """Votes toxic if at least `least_words` distinct words match its terms.

    The matching words must also have a total weight of at least `least_weight`.
    """

    name: str
    terms: Sequence[str]
    least_words: int = 1
    least_weight: float = 0.0

    def __post_init__(self):
        if any(
            term.endswith("*") and len(term) - 1 not in STEM_LENGTHS
            for term in self.terms
        ):
            raise ValueError(
                f"{self.name}: a stem must have one of the lengths {STEM_LENGTHS}"
            )

    def votes(self, texts: TokenizedTexts) -> np.ndarray:
        text_idx, weights, _ = texts.matches(self.terms)
        has_min_words = np.bincount(text_idx, minlength=len(texts)) >= self.least_words
        return has_min_words & (
            np.bincount(text_idx, weights, len(texts)) >= self.least_weight
        )


@dataclass(frozen=True)
class Pattern:
    """Votes toxic if an RE2 regex matches anywhere. Matching is linear in the text length."""

    name: str
    expression: str

    def votes(self, texts: TokenizedTexts) -> np.ndarray:
        is_match = pc.match_substring_regex(texts.strings, self.expression)
        return is_match.to_numpy(zero_copy_only=False)


Voter = Lexicon | Pattern

# Common abusive terms by category: English first, then German, French and Spanish.
_WORD_LISTS = {
    "stupidity": "idiot idiot* moron moron* stupid imbecile dumb dumbass cretin halfwit brainless "
    "dummkopf trottel vollidiot abruti crétin imbécile estúpido imbécil",
    "worthlessness": "worthless pathetic loser losers lowlife deadbeat "
    "versager nichtsnutz minable raté inútil fracasado",
    "disgust": "disgusting scum scumbag trash filth filthy vermin vile "
    "abschaum ekelhaft ordure pourriture asqueroso escoria",
    "ridicule": "clown clowns fool fools buffoon freak jerk creep "
    "witzfigur bouffon guignol payaso",
    "profanity": "fuck fuck* shit shitty bullshit asshole bastard bitch "
    "arschloch scheiße connard merde putain cabrón gilipollas mierda",
}
_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)?(?: such| just| nothing but)?(?: an?)?(?: \w+)? "
    r"(?:idiot|moron|loser|fool|liar|pig|joke|disgrace|waste of)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will|'m going to|'m gonna) "
    r"(?:kill|hurt|destroy|beat|hunt) you",
    "death_wish": r"(?i)\b(?:kill yourself|drop dead|go die|hope you die|deserves? to die)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you|i hate you)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[1!]d[i1!][o0]t)",
    "shouting": r"(?:\b[A-Z]{2,}[!?]* +){4}[A-Z]{2,}!",
}

VOTERS: tuple[Voter, ...] = (
    *(Lexicon(name, terms.split()) for name, terms in _WORD_LISTS.items()),
    *(Pattern(name, expression) for name, expression in _PATTERNS.items()),
)
