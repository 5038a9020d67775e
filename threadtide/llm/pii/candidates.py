"""Candidate span generation and feature extraction for PII classification."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    flatten,
    length,
    lit,
    lower,
    regexp_count,
    struct,
    transform,
    when,
)

from threadtide.functions.arrays import bind_once
from threadtide.llm.pii.matches import find_all
from threadtide.llm.pii.patterns import CANDIDATE_PATTERNS, PII_KINDS, PiiPattern

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv6|host|client|address|adresse|dirección|login|from",
    "card": "card|visa|mastercard|amex|cc|(?:kredit)?karte|carte|tarjeta",
    "phone": "(?:tele)?phone|tel|call|mobile|cell|fax|telefon|handy|tél|téléphone|teléfono|móvil",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": "password|passwd|pwd|token|secret|key|bearer|passwort|mot de passe|contraseña",
}
# Keywords that typically precede a non-PII number or name.
NEGATIVE_CONTEXT_KEYWORDS = (
    "order|invoice|ref|isbn|ean|sku|serial|tracking|ticket|item|part|id|version|build|commit|sha|checksum|timestamp"
    "|bestellung|rechnung|commande|facture|pedido|factura"
)
UNIT_SUFFIX_PATTERN = r"^ ?(?:[€$%](?![€$%])|(?:usd|eur|bytes|ms|km|kg|views|people)\b)"
DATE = r"^\(?(?:\d{1,2}\W\d{1,2}\W(?:19|20)\d\d|(?:19|20)\d\d\W\d{1,2}\W\d{1,2})\b"


def find_pattern_matches(
    text: Column,
    patterns: Sequence[PiiPattern],
    map_match: Callable[[int, Column], Column],
) -> Column:
    """Return `map_match(pattern_index, match)` for every match of each of `patterns`. Matches may overlap."""
    triggers = list(dict.fromkeys(pattern.trigger for pattern in patterns))

    def match_pattern(index: int, pattern: PiiPattern, trigger_flags: Column) -> Column:
        mapped_matches = transform(
            find_all(text, pattern.regex), lambda match: map_match(index, match)
        )
        return when(trigger_flags[triggers.index(pattern.trigger)], mapped_matches)

    def match_all_patterns(trigger_flags: Column) -> Column:
        matches_by_pattern = array(
            *(
                match_pattern(index, pattern, trigger_flags)
                for index, pattern in enumerate(patterns)
            )
        )
        return flatten(
            F.filter(matches_by_pattern, lambda matches: matches.isNotNull())
        )

    return bind_once(array(*map(text.rlike, triggers)), match_all_patterns)


def _has_preceding_keyword(before: Column, keywords: str) -> Column:
    """Check whether any of `keywords` is among the last three words before the match."""
    return before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
    )


def _extract_features(match: Column) -> dict[str, Column]:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    return {
        **{
            f"generator_{index}": match["generator"] == index
            for index in range(len(CANDIDATE_PATTERNS))
        },
        "is_valid": match["is_valid"],
        "length": length(value),
        "digits": count_matches("[0-9]"),
        "letters": count_matches(r"\p{L}"),
        "groups": count_matches(r"[\p{L}0-9]+"),
        "hyphens": count_matches("-"),
        "has_plus": value.startswith("+"),
        "has_brackets": value.rlike(r"[\[(]"),
        "has_card_prefix": value.rlike("^(?:4|5[1-5]|3[47]|6011)"),
        "is_date": value.rlike(DATE),
        "has_cue": match["has_cue"],
        "has_counter_cue": _has_preceding_keyword(before, NEGATIVE_CONTEXT_KEYWORDS),
        "has_unit": lower(after).rlike(UNIT_SUFFIX_PATTERN),
        "is_fragment": before.rlike(r"(?:[\p{L}/_]|[0-9][.,])\z")
        | after.rlike(r"^(?:[\p{L}/_]|[.,][0-9])"),
    }


def generate_candidates(text: Column) -> Column:
    """Return a (kind, start, end, features) struct for every match of a candidate pattern in `text`."""

    def annotate_match(index: int, match: Column) -> Column:
        pattern = CANDIDATE_PATTERNS[index]
        return (
            match.withField("generator", lit(index))
            .withField("kind", lit(pattern.kind))
            .withField("is_valid", pattern.is_valid(match["value"]))
            .withField(
                "has_cue",
                _has_preceding_keyword(match["before"], CONTEXT_KEYWORDS[pattern.kind]),
            )
        )

    def build_candidate(match: Column) -> Column:
        features = array(
            *(feature.cast("double") for feature in _extract_features(match).values())
        )
        return struct(
            *(match[name].alias(name) for name in ("kind", "start", "end")),
            features.alias("features"),
        )

    return transform(
        find_pattern_matches(text, CANDIDATE_PATTERNS, annotate_match), build_candidate
    )


def kind_order(kind: Column) -> Column:
    return array_position(lit(list(PII_KINDS)), kind)
