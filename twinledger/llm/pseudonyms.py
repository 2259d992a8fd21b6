"""Replacing personal data by pseudonyms of the same format, with built-in functions only.

A value that passes its format's validation is permuted, under a secret, among the valid values of
that format. So equal values get equal pseudonyms in every document, different values never share
one, no table of values is kept, and whoever holds the secret can restore the text. Lengths and
punctuation stay as they are.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    array_repeat,
    char,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    lit,
    lpad,
    pmod,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    year,
    zip_with,
)

from twinledger.functions.columns import ColumnOrName, as_column
from twinledger.llm.feistel import FeistelCipher
from twinledger.llm.matches import all_matches, let, match_spans, replace_matches

# A value is neither part of a word nor of a longer dotted or dashed number; a time may follow.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
_RIGHT_BOUNDARY = r"(?:(?=T\d\d:)|(?![0-9A-Za-z]|[.-][0-9]))"

_FIRST_YEAR, _YEARS = 1900, 200
_DATE_FIELDS = {
    "yyyy": r"\d{4}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
# Under 4% of a date's images are no real day, so all these miss with a chance below 1e-22.
_DATE_STEPS = 16

# The countries of the Single Euro Payments Area, by the length of their IBANs.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "MK SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE ME RS VA",
    23: "GI",
    24: "AD CZ ES MD RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "AL CY HU PL",
    31: "MT",
}


@dataclass(frozen=True)
class PiiFormat:
    """A kind of value. ``rewrite`` gives the pseudonym of a match, or null if it is not valid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Letters and digits of the mailbox name stay in their class; the domain is kept."""
    mailbox = substring_index(value, "@", 1)
    symbol = "[0-9A-Za-z]"

    def rewritten(codes: Column) -> Column:
        firsts = transform(
            codes,
            lambda code: when(code >= ord("a"), ord("a"))
            .when(code >= ord("A"), ord("A"))
            .otherwise(ord("0")),
        )
        radices = transform(
            codes, lambda code: when(code >= ord("A"), 26).otherwise(10)
        )
        moved = _permute_within_ranges(codes, firsts, radices, cipher, "email")
        return replace_matches(
            mailbox, symbol, transform(moved, lambda code: char(code))
        )

    codes = transform(
        all_matches(mailbox, symbol), lambda character: F.ascii(character)
    )
    return concat_ws("@", let(codes, rewritten), substring_index(value, "@", -1))


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Valid by its Luhn check digit, which is computed anew; the network's digit is kept."""

    def shortfall(digits: Column) -> Column:
        doubled = lit([2 * digit % 10 + digit // 5 for digit in range(10)])
        terms = transform(
            reverse(digits),
            lambda digit, at: when(at % 2 == 1, doubled[digit]).otherwise(digit),
        )
        return pmod(aggregate(terms, lit(0), lambda rest, term: rest - term), lit(10))

    def with_check_digit(body: Column) -> Column:
        return array_append(body, shortfall(array_append(body, 0)))

    def rewritten(digits: Column) -> Column:
        body = _permute_digits(
            F.slice(digits, 1, size(digits) - 1), lit(1), cipher, "card"
        )
        return when(
            shortfall(digits) == 0, _replace_digits(value, let(body, with_check_digit))
        )

    return let(_extract_digits(value), rewritten)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Valid by its two check digits, which are computed anew; all letters are kept."""
    country = value.substr(1, 2)
    account = substr(value, lit(5))

    def remainder(so_far: Column, character: Column) -> Column:
        worth = conv(character, 36, 10).cast("int")
        return (so_far * when(worth < 10, 10).otherwise(100) + worth) % 97

    def with_check_digits(number: Column) -> Column:
        characters = all_matches(concat(number, country, lit("00")), r"\w")
        check = 98 - aggregate(characters, lit(0), remainder)
        return format_string("%s%02d%s", country, check, number)

    moved = let(
        _extract_digits(account),
        lambda digits: _permute_digits(digits, lit(0), cipher, "iban"),
    )
    rewritten = let(_replace_digits(account, moved), with_check_digits)
    return when(with_check_digits(account) == value, rewritten)


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Valid with 8 to 15 digits. North American numbers link with and without their prefix 1."""

    def rewritten(digits: Column) -> Column:
        zone = when(value.startswith("+1"), 1).when(value.startswith("+"), 2)
        moved = _permute_digits(
            digits, zone.otherwise(size(digits) - 10), cipher, "phone"
        )
        return when(size(digits).between(8, 15), _replace_digits(value, moved))

    return let(_extract_digits(value), rewritten)


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Valid with an area from 001 to 899 other than 666, and no field of zeros."""
    area, group, serial = (split(value, "-")[at].cast("int") for at in range(3))
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def written(moved: Column) -> Column:
        new_area = moved[0] + 1 + (moved[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, moved[1] + 1, moved[2] + 1)

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        valid, let(cipher.permute(symbols, lit([898, 99, 9999]), "ssn"), written)
    )


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Valid with octets up to 255 and without leading zeros; each keeps its number of digits."""
    parts = split(value, r"\.")
    octets = parts.cast("array<int>")

    def by_length(*choices: int) -> Column:
        return transform(parts, lambda part: lit(list(choices))[F.length(part) - 1])

    moved = _permute_within_ranges(
        octets, by_length(0, 10, 100), by_length(10, 90, 156), cipher, "ip"
    )
    valid = (array_max(octets) <= 255) & (octets.cast("array<string>") == parts)
    return when(valid, array_join(moved.cast("array<string>"), "."))


def _date(layouts: Sequence[str], value: Column, cipher: FeistelCipher) -> Column:
    """Valid as a real day of the years 1900 to 2099; a day links across all layouts."""
    fields = all_matches(value, r"\d+")

    def year_month_day(places: Column) -> Column:
        return transform(places, lambda place: fields[place].cast("int"))

    def places_if_valid(layout: str) -> Column:
        initials = [field[0] for field in re.findall(r"\w+", layout)]
        places = lit([initials.index(initial) for initial in "yMd"])
        fits = value.rlike(f"^{_date_pattern(layout)}$")
        return when(fits & _is_valid_date(year_month_day(places)), places)

    def written(places: Column, moved: Column) -> Column:
        def padded(field: Column, place: Column) -> Column:
            number = moved[array_position(places, place) - 1]
            return lpad(number.cast("string"), F.length(field), "0")

        return replace_matches(value, r"\d+", transform(fields, padded))

    def rewritten(places: Column) -> Column:
        moved = let(year_month_day(places), partial(_permute_date, cipher))
        return when(places.isNotNull(), let(moved, partial(written, places)))

    return let(coalesce(*map(places_if_valid, layouts)), rewritten)


def _permute_date(cipher: FeistelCipher, start: Column) -> Column:
    """Permute year, month and day again and again, until they name a real day.

    Each keeps its number of digits, and a day above 12 stays so. The image thus fits every layout
    that the original fits, with the same length, and no other.
    """
    month, day = start[1], start[2]
    firsts = array(
        lit(_FIRST_YEAR),
        when(month < 10, 1).otherwise(10),
        when(day < 10, 1).when(day < 13, 10).otherwise(13),
    )
    radices = array(
        lit(_YEARS),
        when(month < 10, 9).otherwise(3),
        when(day < 10, 9).when(day < 13, 3).otherwise(19),
    )

    def step(reached: Column, number: Column) -> Column:
        image = _permute_within_ranges(reached, firsts, radices, cipher, "date")
        return when((number > 0) & _is_valid_date(reached), reached).otherwise(image)

    return aggregate(sequence(lit(0), lit(_DATE_STEPS - 1)), start, step)


def _is_valid_date(year_month_day: Column) -> Column:
    day = array_join(year_month_day.cast("array<string>"), "-").try_cast("date")
    return year(day).between(_FIRST_YEAR, _FIRST_YEAR + _YEARS - 1)


def _date_pattern(layout: str) -> str:
    return re.sub(
        r"\w+|\W", lambda mark: _DATE_FIELDS.get(mark[0], re.escape(mark[0])), layout
    )


def _iban_pattern() -> str:
    shapes = (
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    return rf"(?=[A-Z][A-Z]\d)(?:{'|'.join(shapes)})"


def date_format(*layouts: str) -> PiiFormat:
    """Dates written as ``yyyy``, ``MM`` and ``dd`` in some order, with punctuation between.

    ``M`` and ``d`` need no leading zero. A value is read in the first layout that gives a real day.
    """
    return PiiFormat(
        "date", "|".join(map(_date_pattern, layouts)), partial(_date, layouts)
    )


FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,63}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    PiiFormat("iban", _iban_pattern(), _pseudonymise_iban),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}",
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[1-9](?:\d{0,2} ?\(\d{1,4}\)(?:[ -]?\d){4,10}|(?:[ -]?\d){7,14})",
        _pseudonymise_phone,
    ),
    PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _pseudonymise_ssn),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
    date_format(
        "yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy", "d.M.yyyy", "MM-dd-yyyy", "dd-MM-yyyy"
    ),
)


def pseudonymise(
    text: ColumnOrName, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """``struct<text, spans>``: the new text, and ``struct<kind, start, end>`` for each pseudonym.

    Positions count code points from 0, in the old and the new text alike, and the end is exclusive.
    Values that fail validation are left alone. A null text stays null and has no spans. Like any
    permutation, this one maps a value to itself now and then: once in as many as its format has.
    """
    return _pseudonymise_text(
        as_column(text).cast("string"), FeistelCipher(secret), formats
    )


def restore(
    text: ColumnOrName, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """The text from which ``pseudonymise`` made this one under the same secret and formats."""
    return _pseudonymise_text(
        as_column(text), FeistelCipher(secret, inverse=True), formats
    )["text"]


def _pseudonymise_text(
    text: Column, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> Column:
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(entry.pattern for entry in formats)}){_RIGHT_BOUNDARY}"

    def judged(match: Column) -> Column:
        def as_format(entry: PiiFormat) -> Column:
            value = entry.rewrite(match, cipher).alias("value")
            fits = match.rlike(f"^(?:{entry.pattern})$")
            return when(fits, struct(lit(entry.kind).alias("kind"), value))

        return coalesce(*map(as_format, formats))

    def rebuilt(matches: Column, verdicts: Column) -> Column:
        values = zip_with(
            verdicts, matches, lambda new, old: coalesce(new["value"], old)
        )
        kinds = transform(
            verdicts, lambda new: when(new["value"].isNotNull(), new["kind"])
        )
        new_text = when(size(matches) > 0, replace_matches(text, pattern, values))
        spans = let(kinds, lambda bound: match_spans(text, pattern, matches, bound))
        return struct(new_text.otherwise(text).alias("text"), spans.alias("spans"))

    return let(
        all_matches(text, pattern),
        lambda matches: let(transform(matches, judged), partial(rebuilt, matches)),
    )


def _extract_digits(value: Column) -> Column:
    return all_matches(value, r"\d").cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return replace_matches(value, r"\d", digits.cast("array<string>"))


def _permute_digits(
    digits: Column, kept: Column, cipher: FeistelCipher, domain: str
) -> Column:
    """Permute all digits after the first ``kept`` ones."""
    rest = F.slice(digits, kept + 1, size(digits))
    moved = cipher.permute(rest, array_repeat(lit(10), size(rest)), domain)
    return concat(F.slice(digits, 1, kept), moved)


def _permute_within_ranges(
    values: Column, firsts: Column, radices: Column, cipher: FeistelCipher, domain: str
) -> Column:
    """Permute values of which each lies in the range of its radix from its first value on."""
    moved = cipher.permute(
        zip_with(values, firsts, lambda a, b: a - b), radices, domain
    )
    return zip_with(moved, firsts, lambda a, b: a + b)
