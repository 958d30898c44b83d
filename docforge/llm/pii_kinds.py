"""Detection patterns, surrogate generators and formatters for each kind of PII.

A mention is a matched span of text. Its value is its normalised form, such as the digits of a
phone number. A surrogate is generated per value, then formatted to match each mention.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from docforge.functions.columns import let
from docforge.llm import pii_lexicon as lexicon

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"

_ALPHABETS = (lexicon.DIGITS, *lexicon.LETTERS)
_NUMBER_END = rf"{WORD_END}(?![.,-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_LABEL = rf"""(?i:{"|".join(lexicon.SECRET_LABELS)})["']? ?[=:] ?["']?"""
_KEY_ID_LABEL = "A[KS]IA"
_NAME_ENDING = rf"(?<=..)(?:{'|'.join(lexicon.SURNAME_ENDINGS)})$"
_MAX_IPV4_STRETCH = 16


def _random_index(
    seed: Column, position: Column | int, n_choices: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(n_choices)).cast("int")


def _randomize_characters(
    text: Column, seed: Column, alphabets: Sequence[str] = _ALPHABETS
) -> Column:
    """Replace each letter and digit with a random one from the same alphabet, preserving case."""

    def randomize_char(char: Column, position: Column) -> Column:
        lower = F.lower(char)
        cases = [
            F.when(F.lit(alphabet).contains(lower), alphabet) for alphabet in alphabets
        ]
        for script, letters in lexicon.LETTERS_BY_SCRIPT.items():
            cases.append(F.when(char.rlike(rf"\p{{Is{script}}}"), letters))
        cases.append(F.when(char.rlike(r"[\p{L}\p{N}]"), lexicon.LETTERS[0]))
        replacement = let(
            F.coalesce(*cases, char),
            lambda letters: letters.substr(
                _random_index(seed, position, F.length(letters)) + 1, F.lit(1)
            ),
        )
        return F.when(char == lower, replacement).otherwise(F.upper(replacement))

    return F.array_join(F.transform(F.split(text, ""), randomize_char), "")


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _random_digits(seed: Column, length: Column) -> Column:
    digits = F.transform(
        F.sequence(F.lit(1), length), lambda position: _random_index(seed, position, 10)
    )
    return F.array_join(digits.cast("array<string>"), "")


def _replace_digits(mention: Column, digits: Column) -> Column:
    """Replace the trailing digits of `mention` with `digits`, prepending any overflow."""

    def replace_digit(char: Column, position: Column) -> Column:
        offset_from_end = F.length(_extract_digits(F.substr(mention, position + 1)))
        should_replace = char.rlike(r"\d") & (offset_from_end <= F.length(digits))
        return F.when(
            should_replace, digits.substr(-offset_from_end, F.lit(1))
        ).otherwise(char)

    overflow = F.left(digits, F.length(digits) - F.length(_extract_digits(mention)))
    return F.concat(
        overflow, F.array_join(F.transform(F.split(mention, ""), replace_digit), "")
    )


def _luhn_remainder(digits: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, lexicon.DIGITS, "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _generate_email(value: Column, seed: Column, stretch: Column) -> Column:
    """Generate an email address with the same top-level domain."""
    tld = F.regexp_extract(value, r"\.[^.]*$", 0)
    template = F.concat(
        F.repeat(F.lit("x"), stretch), F.regexp_replace(value, r"\.[^.]*$", "")
    )
    return F.concat(_randomize_characters(template, seed), tld)


def _generate_card_number(value: Column, seed: Column, stretch: Column) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit (the card network)."""
    payload = F.concat(
        value.substr(1, 1), _random_digits(seed, F.length(value) - 2 + stretch)
    )
    check_digit = (10 - _luhn_remainder(F.concat(payload, F.lit("0")))) % 10
    return F.concat(payload, check_digit.cast("string"))


def _generate_phone(value: Column, seed: Column, stretch: Column) -> Column:
    """Generate a phone number, changing at most the last nine digits to keep the country code."""
    prefix_length = F.greatest(F.length(value) - 9, F.lit(1))
    return F.concat(
        F.left(value, prefix_length),
        _random_digits(seed, F.length(value) - prefix_length + stretch),
    )


def _generate_ip_address(value: Column, seed: Column, stretch: Column) -> Column:
    """Generate an IP address, preserving the length of each octet when `stretch` is 0.

    Falls back to IPv6 once `stretch` exceeds `_MAX_IPV4_STRETCH`.
    """

    def generate_octet(original: Column, position: Column) -> Column:
        low = F.when(
            stretch == 0, F.lit([1, 10, 100])[F.length(original) - 1]
        ).otherwise(1)
        high = F.when(
            stretch == 0, F.lit([9, 99, 254])[F.length(original) - 1]
        ).otherwise(254)
        return (low + _random_index(seed, position, high - low + 1)).cast("string")

    hextets = (
        F.lower(F.hex(_random_index(seed, position, 2**16))) for position in range(6)
    )
    as_ipv4 = F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")
    as_ipv6 = F.concat_ws(":", F.lit("2001:db8"), *hextets)
    return F.when(stretch <= _MAX_IPV4_STRETCH, as_ipv4).otherwise(as_ipv6)


def _extract_secret_label(mention: Column) -> Column:
    return F.regexp_extract(mention, f"^(?:{_SECRET_LABEL})?(?:{_KEY_ID_LABEL})?", 0)


def _generate_secret(value: Column, seed: Column, stretch: Column) -> Column:
    padded = F.concat(value, F.repeat(F.lit("0"), stretch))
    as_hex = _randomize_characters(padded, seed, (lexicon.DIGITS, lexicon.HEX_LETTERS))
    return F.when(value.rlike(r"^\p{XDigit}+$"), as_hex).otherwise(
        _randomize_characters(padded, seed)
    )


def _generate_name(value: Column, seed: Column, stretch: Column) -> Column:
    return _randomize_characters(
        F.concat(value, F.repeat(F.lower(F.right(value, F.lit(2))), stretch)), seed
    )


@dataclass(frozen=True)
class PiiKind:
    """Detection and replacement rules for one kind of PII.

    `draw` generates a surrogate from a value, a seed and a stretch (how far to widen the format).
    `value` normalises a mention, returning null if it matches the pattern but fails validation.
    """

    pattern: str
    draw: Callable[[Column, Column, Column], Column]
    value: Callable[[Column], Column] = lambda mention: mention
    write: Callable[[Column, Column], Column] = lambda mention, surrogate: surrogate


# PII kinds detectable by format alone. If several patterns match, the first takes precedence.
FORMATTED_KINDS = {
    "email": PiiKind(
        r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _generate_email,
        F.lower,
        lambda mention, surrogate: F.when(
            mention == F.upper(mention), F.upper(surrogate)
        ).otherwise(surrogate),
    ),
    "card": PiiKind(
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})" + _NUMBER_END,
        _generate_card_number,
        lambda mention: F.when(
            _luhn_remainder(_extract_digits(mention)) == 0, _extract_digits(mention)
        ),
        _replace_digits,
    ),
    "social_security_number": PiiKind(
        r"\d{3}-\d\d-\d{4}" + _NUMBER_END,
        lambda value, seed, stretch: _random_digits(seed, F.length(value) + stretch),
        _extract_digits,
        _replace_digits,
    ),
    "ip_address": PiiKind(
        rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}{WORD_END}(?!\.\d)",
        _generate_ip_address,
    ),
    "phone": PiiKind(
        r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+\d(?:[ .()-]{0,2}\d){7,14})" + WORD_END,
        _generate_phone,
        lambda mention: _extract_digits(F.regexp_replace(mention, r"^\+1", "")),
        _replace_digits,
    ),
    "secret": PiiKind(
        rf"""{_SECRET_LABEL}(?=[^\s"'\d]{{0,64}}\d)[^\s"']{{7,}}[^\s"'.,;!?)]"""
        rf"|{_KEY_ID_LABEL}[0-9A-Z]{{16}}{WORD_END}",
        _generate_secret,
        lambda mention: F.substr(mention, F.length(_extract_secret_label(mention)) + 1),
        lambda mention, surrogate: F.concat(_extract_secret_label(mention), surrogate),
    ),
}

# Any part of a person's name that is not a given name from the lexicon.
SURNAME = PiiKind(
    r"\p{Lu}\p{Ll}+",
    _generate_name,
    lambda mention: F.regexp_replace(mention, _NAME_ENDING, ""),
    lambda mention, stem: F.concat(stem, F.regexp_extract(mention, _NAME_ENDING, 0)),
)
