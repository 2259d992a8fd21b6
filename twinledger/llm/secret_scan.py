"""Finding credentials in texts, by known shapes and by entropy, with built-in functions only.

Every long run of key-like characters is a candidate. A window slides over each stretch of it that
stays within one character class. The window's character counts are updated as one character enters
and one leaves, and with them its Shannon entropy. A candidate is reported if some window is about
as varied as random text of its class and length, unless the allow-list explains it.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_sort,
    coalesce,
    concat,
    exists,
    floor,
    get,
    isnotnull,
    length,
    lit,
    position,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from twinledger.functions.columns import ColumnOrName, any_of, as_column
from twinledger.llm.matches import all_matches, let, match_spans

KNOWN_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"

# An assignment to a name that suggests a secret, a cloud access key, and a long hexadecimal string.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX_STRING = "[0-9a-f]{24,}"

_CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet of keys, and the bits of entropy from which a window of it looks random.

    A short run has few windows, so its best one is lower. ``short_bits`` replace ``min_bits`` for
    such runs: the first from the length of one window, and each next from four characters more.
    """

    alphabet: str
    min_bits: float
    window: int = 20
    short_bits: tuple[float, ...] = ()

    def limit(self, run: Column) -> Column:
        """The bits from which a run, at least one window long, looks random."""
        step = F.least(
            floor((length(run) - self.window) / 4), lit(len(self.short_bits))
        )
        return get(lit([*self.short_bits, self.min_bits]), step.cast("int"))


# Short runs need the entropy that 999 in 1,000 simulated random keys of their length reach.
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, 3.1, short_bits=(2.7, 2.84, 2.96, 3.03)),
    CharacterClass(
        digits + ascii_uppercase, 3.6, short_bits=(3.2, 3.34, 3.42, 3.52, 3.58)
    ),
    CharacterClass(
        digits + ascii_lowercase,
        3.7,
        short_bits=(3.2, 3.34, 3.42, 3.52, 3.58, 3.64, 3.68, 3.68),
    ),
    CharacterClass(
        digits + ascii_letters + "+/_-",
        3.9,
        short_bits=(3.48, 3.62, 3.68, 3.74, 3.78, 3.82, 3.88),
    ),
)

_CHAR_CLASS_TRANSITION = (
    "(?:[a-z](?=[A-Z0-9])|(?<=[A-Z])[A-Z](?=[a-z])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z]))"
)
_WORD = "(?=[A-Za-z]{0,2}[aeiouy]|[AEIOU])(?:[A-Z]|(?<![A-Za-z0-9])[a-z])[a-z]{3,}"
# A random key may lack digits or hold slashes by chance. What people write also keeps to one case,
# or seldom switches between cases and digits, or holds two words.
_READABLE = f"(?>(?!.*[a-z])|(?!.*[A-Z])|(?!(?>.*?{_CHAR_CLASS_TRANSITION}){{4}})|(?=(?>.*?{_WORD}){{2}}))"

# A candidate in which one of these is found is no secret.
ALLOW_LIST = (
    # Words and identifiers, and plain numbers.
    f"^(?!.*[0-9]){_READABLE}",
    "^[^A-Za-z]*$",
    # Paths and slugs, which consist of short pieces.
    f"^(?!.*[A-Za-z0-9]{{12}}){_READABLE}",
    # UUIDs and subresource integrity digests.
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "^sha(1|256|384|512)-",
    # Placeholders in documentation, and spelled-out alphabets.
    "(?i:example|placeholder|changeme|xxxxxx|0123456789|abcdefghij)",
)


def find_secret_spans(
    text: ColumnOrName,
    *,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """An array of ``struct<kind, start, end>``, ordered by start and then kind; empty for null.

    Positions count code points from 0, and the end is exclusive. Spans of one kind never overlap,
    but those of different kinds may. An ``assign`` span runs from the name to the end of the value.
    The allow-list suppresses ``entropy`` spans only.
    """
    text = coalesce(as_column(text).cast("string"), lit(""))

    def long_value(assignment: Column) -> Column:
        return (
            length(regexp_extract(assignment, _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_LENGTH
        )

    def suspicious(candidate: Column) -> Column:
        allowed = any_of(candidate.rlike(pattern) for pattern in allow_list)
        return ~allowed & any_of(
            _has_high_entropy(candidate, characters) for characters in classes
        )

    spans = concat(
        _find_pattern_spans(text, "assign", _ASSIGNMENT, long_value),
        _find_pattern_spans(text, "access", _ACCESS_KEY),
        _find_pattern_spans(text, "hex", _HEX_STRING),
        _find_pattern_spans(text, ENTROPY_KIND, _CANDIDATE, suspicious),
    )
    # The sort is stable, so spans with the same start keep the order of their kinds.
    return array_sort(spans, lambda first, second: first["start"] - second["start"])


def max_window_entropy(run: Column, characters: CharacterClass) -> Column:
    """The highest entropy, in bits, of any window of a run that is at least one window long."""
    window = characters.window
    # A window's entropy is log2(window) - mass / window, where mass sums count * log2(count).
    mass_of = [0.0, *(count * math.log2(count) for count in range(1, window + 2))]
    rise_from = lit([after - before for before, after in zip(mass_of, mass_of[1:])])

    def state(counts: Column, mass: Column, least: Column) -> Column:
        return struct(counts.alias("counts"), mass.alias("mass"), least.alias("least"))

    def slide(symbols: Column) -> Column:
        def step(before: Column, at: Column) -> Column:
            enters = symbols[at]
            leaves = get(symbols, at - window)
            gained = get(rise_from, before["counts"][enters])
            lost = zeroifnull(get(rise_from, get(before["counts"], leaves) - 1))
            mass = before["mass"] + gained - lost
            counts = transform(
                before["counts"],
                lambda count, symbol: when(symbol == enters, count + 1)
                .when(symbol == leaves, count - 1)
                .otherwise(count),
            )
            least = when(at < window, mass).otherwise(F.least(mass, before["least"]))
            return when(enters == leaves, before).otherwise(state(counts, mass, least))

        empty = state(
            array_repeat(lit(0), len(characters.alphabet)), lit(0.0), lit(0.0)
        )
        return aggregate(sequence(lit(0), size(symbols) - 1), empty, step)["least"]

    alphabet = lit(characters.alphabet)
    symbols = transform(
        split(run, ""), lambda character: position(character, alphabet) - 1
    )
    return math.log2(window) - let(symbols, slide) / window


def _has_high_entropy(candidate: Column, characters: CharacterClass) -> Column:
    runs = all_matches(
        candidate, f"[{re.escape(characters.alphabet)}]{{{characters.window},}}"
    )
    return exists(
        runs, lambda run: max_window_entropy(run, characters) >= characters.limit(run)
    )


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    counts: Callable[[Column], Column] = isnotnull,
) -> Column:
    def locate(matches: Column) -> Column:
        kinds = transform(matches, lambda match: when(counts(match), kind))
        return let(kinds, lambda bound: match_spans(text, pattern, matches, bound))

    return let(all_matches(text, pattern), locate)
