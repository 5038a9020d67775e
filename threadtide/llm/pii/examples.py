"""Synthetic labelled sentences for training the default PII detector. None of the values are real.

Each sentence contains one value, either PII or a hard negative, after a prefix and among filler words.
In a template, # is a digit, N a digit from 2 to 9, ~ a lowercase letter, ^ an uppercase letter or digit
and * a hex digit. L is the Luhn check digit, and KK are the IBAN check digits.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    get,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from threadtide.functions.arrays import with_optimizer_barrier, nested_literal
from threadtide.llm.pii.patterns import iban_remainder, passes_luhn

ALPHABETS = {
    "#": string.digits,
    "N": "23456789",
    "~": string.ascii_lowercase,
    "^": "ABCDEFGHMPQRSTUVWXYZ234567",
    "*": "0123456789abcdef",
}


class ExampleTemplate(NamedTuple):
    """Value formats (`shapes`) and prefixes (`leads`) for examples of a PII `kind`, or negative examples if it is None."""

    kind: str | None
    shapes: tuple[str, ...]
    leads: tuple[str, ...] = ("",)


_EMAILS = (
    *("~~~~ [at] ~~~~~ [dot] ~~~", "~~.~~~(at)~~~~.~~", "~~~~## @ ~~~~~.~~~"),
    *("~é~~~@~~ü~.~~", "~~~.##@~~~#.~~~~.~~~"),
)
_FILES_AND_PRICES = (
    "~~~~@#x.png",
    "~~~~~@#.##.#",
    "~~~~ @ #.##",
    "## @ ##.#~~",
    "~~~(at)#.#",
)
_IPS = (
    "2***:****:***:****:*:****:**:****",
    "2***:***::****:**",
    "fe80::****:****:****:****",
    "1##[.]##[.]#[.]1##",
)
_TIMES_AND_VERSIONS = (
    "##:##:##",
    "#:##:##",
    "##:#:##:###",
    "N##.9##.N##.###",
    "#.#.##.9##",
)
_CARDS = (
    *(
        "4##############L",
        "52#############L",
        "6011###########L",
        "37############L",
        "4###########L",
    ),
    *(
        "4### #### #### ###L",
        "54##-####-####-###L",
        "4###.####.####.###L",
        "34## ###### ####L",
    ),
)
_LONG_NUMBERS = (
    "################",
    "4###############",
    "#############",
    "##################",
    "#### #### #### ####",
)
_DIALLED_PHONES = (
    *("+1 (###) ###-####", "(N##) N##-####", "1-N##-N##-####", "+1 N## N## ####"),
    *(
        "0N ## ## ## ##",
        "0N# #### ####",
        "(0N#) ########",
        "0N##/#######",
        "0044 N# #### ####",
    ),
)
_GROUPED_TEN_DIGITS = ("N##-N##-####", "N##.N##.####")
_TEN_DIGITS = ("N#########", "1#########", "N## ### ####")
_DATES_AND_FRACTIONS = (
    "0N.0N.20##",
    "0N/1#/19##",
    "0N-0N-20## 1#",
    "0.######",
    "0N.##",
    "0N:0# 0N.0N.20##",
)
_IBANS = (
    "DEKK #### #### #### #### ##",
    "GBKK ^^^^ #### #### #### ##",
    "FRKK" + "#" * 23,
    "ESKK" + "#" * 20,
)
_KEYS = (
    "AKIA^^^^^^^^^^^^^^^^",
    "ghp_~^~#~^^~#~~^~^#~~^^~#~^~~^#~^~~^#~^~",
    "sk-~^#~~^^#~~^~#^~~^#~~^#~^~#^~^~#~",
)
_HASHES = (
    "#" + "*" * 39,
    "a#" + "*" * 30,
    "*#" * 32,
    "*******#-****-****-****-************",
)
_PASSWORDS = ("*" * 18, "~~~~~~##", "^~~~~#~~!", "~^#~~^~#~^~~")
_WORDS = ("~~~~~~~~", "~~~~~~", "~~~~~~~~~~.")
_NON_PII_PREFIXES = (
    "order ",
    "Invoice no. ",
    "ref: ",
    "tracking number ",
    "id=",
    "Rechnung ",
    "pedido ",
    "0.",
    "/item/",
)
_EMPTY_OR_NON_PII_PREFIXES = ("", "", *_NON_PII_PREFIXES)

EXAMPLE_TEMPLATES = (
    ExampleTemplate("email", _EMAILS, ("", "", "write to ", "E-Mail: ", "contact ")),
    ExampleTemplate(None, _FILES_AND_PRICES, ("", "install ", "sold ")),
    ExampleTemplate("ip", _IPS, ("", "", "IP ", "login from ", "host: ")),
    ExampleTemplate(None, _TIMES_AND_VERSIONS, ("", "at ", "from ", "version ")),
    ExampleTemplate("card", _CARDS, ("", "", "", "card ", "Visa: ", "tarjeta ")),
    ExampleTemplate(
        "card",
        _LONG_NUMBERS,
        ("card number ", "credit card: ", "Kreditkarte ", "carte bancaire "),
    ),
    ExampleTemplate(None, _LONG_NUMBERS, _EMPTY_OR_NON_PII_PREFIXES),
    ExampleTemplate(None, _CARDS, _NON_PII_PREFIXES),
    ExampleTemplate(
        "phone",
        _DIALLED_PHONES + _GROUPED_TEN_DIGITS,
        ("", "", "", "call ", "Tel. ", "teléfono: "),
    ),
    ExampleTemplate(
        "phone", _TEN_DIGITS, ("call me on ", "phone: ", "Telefon ", "mobile ")
    ),
    ExampleTemplate(None, _TEN_DIGITS, _EMPTY_OR_NON_PII_PREFIXES),
    ExampleTemplate(None, _GROUPED_TEN_DIGITS, _NON_PII_PREFIXES),
    ExampleTemplate(None, _DATES_AND_FRACTIONS, ("", "on ", "call on ")),
    ExampleTemplate(
        "ssn", ("1##-N#-N###", "5##-N#-N###"), ("", "", "SSN ", "social security no. ")
    ),
    ExampleTemplate(
        "ssn",
        ("4##N#N###", "3## N# N###"),
        ("SSN: ", "social security number ", "taxpayer "),
    ),
    ExampleTemplate(
        None,
        ("#########", "### ## ####", "######### bytes", "########## views"),
        _EMPTY_OR_NON_PII_PREFIXES,
    ),
    ExampleTemplate(None, ("###-##-####",), _NON_PII_PREFIXES),
    ExampleTemplate("iban", _IBANS, ("", "", "IBAN ", "Konto: ")),
    ExampleTemplate(
        None,
        ("AB## #### #### ####", "XR##^^^^^^^^^^^^^^", "DE" + "#" * 20),
        _EMPTY_OR_NON_PII_PREFIXES,
    ),
    ExampleTemplate("secret", _KEYS, ("", "", "key: ", "export TOKEN=")),
    ExampleTemplate(
        "secret",
        _HASHES + _PASSWORDS,
        ('token = "', "password=", "Passwort: ", "api_key: '", "secret="),
    ),
    ExampleTemplate(
        None, _HASHES, ("", "commit ", "sha256: ", "checksum=", "id: ", "/files/")
    ),
    ExampleTemplate(
        None,
        (*_PASSWORDS, *_WORDS, "######"),
        ("name=", "Note: ", 'class="', "width: ", "color: "),
    ),
    ExampleTemplate(
        None,
        _WORDS,
        ("the key point: ", "my secret: ", "password: ", "by that token: "),
    ),
)
LEFT_CONTEXTS = (
    "",
    "~~~~ ~~ ~~~~~~ ",
    "~~~ ~~~~~. ",
    "~~~~~~, ~~~ ",
    "~~~~.\n",
    "~~~~ (",
    "~~~~~ | ",
    "~~~ #### ",
)
RIGHT_CONTEXTS = (
    "",
    ".",
    " ~~~~ ~~~",
    ", ~~~~~ ~~",
    ") ~~~",
    ".\n~~~~~",
    '" ~~~',
    "!! ~~~",
    " | ~~~~",
)


def _salted_hash(*salt: Column | str) -> Column:
    return xxhash64("id", *map(lit, salt))


def _choose_option(options: Column, salt: str) -> Column:
    return get(options, pmod(_salted_hash(salt), size(options)).cast("int"))


def _fill_template(template: Column, salt: str) -> Column:
    def fill_char(char: Column, index: Column) -> Column:
        alphabet = coalesce(
            try_element_at(nested_literal(ALPHABETS, "map<string, string>"), char), char
        )
        return substr(
            alphabet,
            pmod(_salted_hash(salt, index), length(alphabet)).cast("int") + 1,
            lit(1),
        )

    return array_join(
        transform(regexp_extract_all(template, lit("(?s)."), 0), fill_char), ""
    )


def _with_check_digits(value: Column) -> Column:
    card_candidates = transform(
        lit(list(string.digits)), lambda digit: replace(value, lit("L"), digit)
    )
    check_digits = format_string(
        "%02d", 98 - iban_remainder(replace(value, lit("KK"), lit("00")))
    )
    iban = replace(value, lit("KK"), check_digits)
    return when(
        value.endswith("L"), get(F.filter(card_candidates, passes_luhn), 0)
    ).otherwise(iban)


def generate_synthetic_examples(
    spark: SparkSession, count: int, first: int = 0
) -> DataFrame:
    """Generate `count` (text, spans) examples starting at index `first`. The output is deterministic across sessions."""
    template_schema = "struct<kind string, shapes array<string>, leads array<string>>"
    templates = nested_literal(
        [template._asdict() for template in EXAMPLE_TEMPLATES],
        f"array<{template_schema}>",
    )
    left_context = _fill_template(
        _choose_option(lit(list(LEFT_CONTEXTS)), "opening"), "opening"
    )
    parts = struct(
        col("family.kind"),
        concat(left_context, _choose_option(col("family.leads"), "lead")).alias(
            "before"
        ),
        _fill_template(_choose_option(col("family.shapes"), "shape"), "value").alias(
            "value"
        ),
        _fill_template(
            _choose_option(lit(list(RIGHT_CONTEXTS)), "closing"), "closing"
        ).alias("after"),
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return (
        spark.range(first, first + count, numPartitions=1)
        .select(
            "id",
            with_optimizer_barrier(_choose_option(templates, "family")).alias("family"),
        )
        .select(inline(array(parts)))
        .select(
            concat("before", _with_check_digits(col("value")), "after").alias("text"),
            F.filter(array(span), lambda x: x["kind"].isNotNull()).alias("spans"),
        )
    )
