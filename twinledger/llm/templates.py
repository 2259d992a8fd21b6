"""Canonicalise texts so that a question matches its re-parameterised variants.

Each text is tokenised into case-folded words and numbers, without punctuation, and has two views.
The *literal* view is that token sequence. The *template* view replaces numbers, names and units
with typed placeholders, called slots, and maps gendered pronouns to one symbol: "Ann ran 3.5 km"
and "Bo Li ran twelve miles" both become "NAME ran NUMBER UNIT".
"""

import unicodedata
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from twinledger.llm.arrays import GOLDEN_GAMMA, hash_spans, hash_windows, ranges, mix64
from twinledger.llm.texts import all_characters, to_code_points

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English number words, units and suffixes that follow a number, and pronouns that vary with a name.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
"""
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft
    foot feet yard yards mile miles mph mg g kg gram grams kilogram kilograms ton tons oz ounce
    ounces lb lbs pound pounds ml l liter liters litre litres cup cups gallon gallons s second
    seconds min minute minutes h hour hours day days week weeks month months year years cent cents
    dollar dollars euro euros yen percent degree degrees am pm st nd rd th
"""
PRONOUNS = "he she him her his hers himself herself"
# Common English sentence starters, which are not treated as names even when capitalised.
SENTENCE_STARTERS = """
    after all also an and answer are as assume at before both but by calculate can compute consider
    determine did do does during each every explain find for from given how however if in is it its
    last later let next no not now of on once or question since so solve some suppose that the
    their then there these they this those to today was we were what when where which while who why
    will with write yesterday you
"""

# Kana and CJK ideographs are written without spaces, so each character counts as a word.
_UNSPACED_BLOCKS = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x32000))
_OTHER, _LETTER, _DIGIT, _UNSPACED = range(4)
_CASED_CODE_POINT_LIMIT = 0x1F000


class TokenizedTexts(NamedTuple):
    """Flattened tokens of a batch of texts; text ``t`` spans ``bounds[t]:bounds[t + 1]``.

    ``symbols`` holds the hashes used to compare windows, and ``values`` the hashes of the original
    slot contents. ``word_bounds`` holds each token's offsets into ``words``.
    """

    is_template: bool
    kinds: np.ndarray
    symbols: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray

    def end_words(self, token_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's first and last word hash, with 0 on any side at a text boundary."""
        first_words = self.words[self.word_bounds[token_indices]] * ~np.isin(
            token_indices, self.bounds
        )
        last_words = self.words[self.word_bounds[token_indices + 1] - 1] * ~np.isin(
            token_indices + 1, self.bounds
        )
        return first_words, last_words

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` tokens, salted to keep the two views distinct."""
        return hash_windows(self.symbols, width) + np.uint64(self.is_template)

    def usable(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and text indices of the windows that do not cross a text boundary."""
        text_indices = np.searchsorted(self.bounds, starts, side="right") - 1
        in_bounds = starts + width <= self.bounds[text_indices + 1]
        return starts[in_bounds], text_indices[in_bounds]


class Canonicaliser:
    """Builds the canonical views of texts. Lookup tables are initialised lazily on first use."""

    def views(self, texts: list[bytes]) -> Iterator[TokenizedTexts]:
        """Yield the literal view of the texts, then the template view."""
        words, is_digits, is_capitalised, bounds = self._tokens(
            [text.decode(errors="replace") for text in texts]
        )
        literal_kinds = np.zeros(len(words), np.uint8)
        literal_word_bounds = np.arange(len(words) + 1)
        yield TokenizedTexts(
            False, literal_kinds, words, words, bounds, words, literal_word_bounds
        )

        kinds = self._kinds(words, is_digits, is_capitalised, bounds)
        # Merge multi-token values such as "3.5", "twenty five" and "Bo Li" into one slot.
        is_boundary = np.ones(len(words) + 1, dtype=bool)
        is_boundary[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == WORD)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        starts = word_bounds[:-1]
        lengths = np.diff(word_bounds)
        kinds, values = kinds[starts], words[starts]
        multiword_slots = np.flatnonzero(lengths > 1)
        offsets = ranges(np.ones_like(multiword_slots), lengths[multiword_slots] - 1)
        slots = np.repeat(multiword_slots, lengths[multiword_slots] - 1)
        np.add.at(
            values,
            slots,
            mix64(words[starts[slots] + offsets] + offsets.view(np.uint64)),
        )
        symbols = np.where(kinds == WORD, values, kinds * GOLDEN_GAMMA)
        kinds[kinds == PRONOUN] = WORD
        yield TokenizedTexts(
            True,
            kinds,
            symbols,
            values,
            np.searchsorted(word_bounds, bounds),
            words,
            word_bounds,
        )

    def _kinds(
        self,
        words: np.ndarray,
        is_digits: np.ndarray,
        is_capitalised: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        vocab_hashes, vocab_kinds, low_bits_filter = self._word_lists
        kinds = is_capitalised * np.uint8(NAME) + is_digits * np.uint8(NUMBER)
        candidates = np.flatnonzero(low_bits_filter[words.astype(np.uint16)])
        vocab_indices = np.searchsorted(vocab_hashes, words[candidates]) % len(
            vocab_hashes
        )
        is_match = vocab_hashes[vocab_indices] == words[candidates]
        kinds[candidates[is_match]] = vocab_kinds[vocab_indices[is_match]]
        units = np.flatnonzero(kinds == UNIT)
        kinds[units[(kinds[units - 1] != NUMBER) | np.isin(units, bounds)]] = WORD
        return kinds

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Tokenise texts into token hashes, digit flags, capitalisation flags and text offsets."""
        class_table, case_fold_table = self._character_tables
        normalised = [
            unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts
        ]
        code_points, text_bounds = to_code_points(normalised)
        indices = code_points.astype(np.intp)
        classes = class_table[indices]
        folded = case_fold_table[indices]
        boundaries = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _UNSPACED))
            + 1
        )
        is_token = classes[boundaries[:-1]] != _OTHER
        starts = boundaries[:-1][is_token]
        ends = boundaries[1:][is_token]
        is_upper = folded != code_points
        return (
            hash_spans(folded.tobytes(), 4 * starts, 4 * ends),
            classes[starts] == _DIGIT,
            is_upper[starts] & ~is_upper[starts + 1] & (ends - starts > 1),
            np.searchsorted(starts, text_bounds),
        )

    @cached_property
    def _character_tables(self) -> tuple[np.ndarray, np.ndarray]:
        characters = all_characters()
        classes = np.strings.isalpha(characters) * np.uint8(_LETTER)
        classes[np.strings.isdecimal(characters)] = _DIGIT
        for start, stop in _UNSPACED_BLOCKS:
            classes[start:stop] = _UNSPACED
        folded = characters.copy()
        folded[:_CASED_CODE_POINT_LIMIT] = np.strings.lower(
            characters[:_CASED_CODE_POINT_LIMIT]
        )
        return classes, folded.view(np.uint32)

    @cached_property
    def _word_lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words_by_kind = {
            NUMBER: NUMBER_WORDS,
            UNIT: UNIT_WORDS,
            PRONOUN: PRONOUNS,
            WORD: SENTENCE_STARTERS,
        }
        words, _, _, bounds = self._tokens(list(words_by_kind.values()))
        kinds = np.repeat(np.array(list(words_by_kind), np.uint8), np.diff(bounds))
        low_bits_filter = np.zeros(2**16, dtype=bool)
        low_bits_filter[words.astype(np.uint16)] = True
        order = np.argsort(words)
        return words[order], kinds[order], low_bits_filter
