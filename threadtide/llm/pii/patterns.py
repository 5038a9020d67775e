"""PII regexes: strict base patterns whose valid matches are always PII, and loose ones that generate candidates.

The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear and
avoid stack overflows on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    substr,
    transform,
    when,
)

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
DIGIT = "[0-9]"
OCTET = r"(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)|0++)"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(reverse(regexp_extract_all(value, lit(DIGIT), 0)), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def iban_remainder(value: Column) -> Column:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN (ISO 13616)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (remainder * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return aggregate(
        regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
    )


def _is_ipv4(value: Column) -> Column:
    return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")


def _is_ipv6(value: Column) -> Column:
    return value.rlike("^(?:[^:]+:){7}[^:]+$") | (
        regexp_count(value, lit(":(?=:)")) == 1
    )


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: length(extract_digits(value)).between(min_digits, max_digits)


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class PiiPattern:
    """A regex and validator for one kind of PII.

    `regex` runs only on texts that match the cheaper `trigger` prefilter. `is_valid` validates each match.
    """

    kind: str
    trigger: str
    regex: str
    is_valid: Callable[[Column], Column]


BASE_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiPattern("ip", DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4),
    PiiPattern(
        "card",
        DIGIT,
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: _digit_count_between(16, 19)(value) & passes_luhn(value),
    ),
    PiiPattern(
        "phone", DIGIT, r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count_between(8, 15)
    ),
)

_AT = r"(?: ?@ ?| ?[\[(](?:at|AT)[\])] ?)"
_DOT = r"(?:\.| dot | ?[\[(](?:dot|DOT)[\])] ?)"
# Access key prefixes used by well-known services.
_has_key_prefix = _regex_validator("^(?:AKIA|ASIA|AIza|gh[pousr]_|sk-|xox[bp]-)")
_ASSIGNMENT_LOOKBEHIND = r"""(?<=[=:]|[=:][ "']|[=:] ["'])"""

CANDIDATE_PATTERNS = (
    PiiPattern(
        "email",
        r"[@\[(]",
        rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_AT}[\p{{L}}0-9-]++(?:{_DOT}[\p{{L}}0-9-]++)++",
        _regex_validator(r"[^\p{L}0-9](?!png|jpg|gif|svg)\p{L}{2,12}$"),
    ),
    PiiPattern(
        "ip",
        DIGIT,
        r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])",
        _regex_validator(r"\["),
    ),
    PiiPattern(
        "ip",
        ":",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
    ),
    PiiPattern("card", DIGIT, r"(?<![0-9])[0-9]{13,19}(?![0-9])", passes_luhn),
    PiiPattern(
        "card",
        DIGIT,
        r"(?<![0-9-])[0-9]{4}([ .-])(?:[0-9]{6}\1[0-9]{5}|(?:[0-9]{4}\1){2}[0-9]{4})(?![0-9])",
        passes_luhn,
    ),
    PiiPattern(
        "phone",
        DIGIT,
        r"(?<![0-9+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
        _regex_validator(r"^(?:\+?1\W?)?\(?[2-9]"),
    ),
    PiiPattern(
        "phone",
        DIGIT,
        r"(?<![0-9+(.-])\(?0[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}(?![0-9])",
        _digit_count_between(9, 15),
    ),
    PiiPattern(
        "ssn",
        DIGIT,
        r"(?<![0-9-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9-])",
        _regex_validator(r"^(?!000|666|9)\d{3}\W?(?!00)\d{2}\W?(?!0000)"),
    ),
    PiiPattern(
        "iban",
        DIGIT,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        lambda value: iban_remainder(value) == 1,
    ),
    PiiPattern(
        "secret",
        DIGIT,
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?![0-9_-]*+(?!\w))[\w-]{20,}+",
        _has_key_prefix,
    ),
    PiiPattern("secret", "AKIA", r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)", _has_key_prefix),
    PiiPattern(
        "secret",
        "[=:]",
        rf"""{_ASSIGNMENT_LOOKBEHIND}[^\s"'=:/]{{6,}}+""",
        _has_key_prefix,
    ),
)
