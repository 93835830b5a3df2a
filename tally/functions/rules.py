"""The eleven field rules of the purchase audit, as Spark column predicates.

Each rule is a boolean ``Column`` that is true exactly when the field is
valid.  Rules never raise and never return NULL: a NULL field breaks its rule.
Matching is case-sensitive, on the whole text unless a rule says otherwise,
with no trimming; ``[0-9]`` is ASCII only.  Patterns are Java regular
expressions (``rlike``), anchored with ``\\A`` and ``\\z`` because ``rlike``
searches anywhere in the text and Java's ``$`` also accepts a final line
terminator.

The rules are deliberately lenient where the audit has always been lenient:
a date may be followed by any text and its month or day may be ``00``, a
card type only has to *start* with a known brand, and address octets may
carry leading zeros.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 3166-1 alpha-2 codes assigned in 2017 (249 codes, alphabetical), plus XK,
# the code commonly used for Kosovo.
COUNTRY_CODES: tuple[str, ...] = tuple(
    """
    AD AE AF AG AI AL AM AO AQ AR AS AT AU AW AX AZ
    BA BB BD BE BF BG BH BI BJ BL BM BN BO BQ BR BS BT BV BW BY BZ
    CA CC CD CF CG CH CI CK CL CM CN CO CR CU CV CW CX CY CZ
    DE DJ DK DM DO DZ
    EC EE EG EH ER ES ET
    FI FJ FK FM FO FR
    GA GB GD GE GF GG GH GI GL GM GN GP GQ GR GS GT GU GW GY
    HK HM HN HR HT HU
    ID IE IL IM IN IO IQ IR IS IT
    JE JM JO JP
    KE KG KH KI KM KN KP KR KW KY KZ
    LA LB LC LI LK LR LS LT LU LV LY
    MA MC MD ME MF MG MH MK ML MM MN MO MP MQ MR MS MT MU MV MW MX MY MZ
    NA NC NE NF NG NI NL NO NP NR NU NZ
    OM
    PA PE PF PG PH PK PL PM PN PR PS PT PW PY
    QA
    RE RO RS RU RW
    SA SB SC SD SE SG SH SI SJ SK SL SM SN SO SR SS ST SV SX SY SZ
    TC TD TF TG TH TJ TK TL TM TN TO TR TT TV TW TZ
    UA UG UM US UY UZ
    VA VC VE VG VI VN VU
    WF WS
    YE YT
    ZA ZM ZW
    XK
    """.split()
)

# Card brand names; a valid card_type starts with one of them.
CARD_NAMES: tuple[str, ...] = (
    "americanexpress",
    "bankcard",
    "china-unionpay",
    "diners-club-carte-blanche",
    "diners-club-enroute",
    "diners-club-international",
    "diners-club-us-ca",
    "instapayment",
    "jcb",
    "laser",
    "maestro",
    "mastercard",
    "solo",
    "switch",
    "visa",
    "visa-electron",
)

_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

PATTERNS: dict[str, str] = {
    "member_id": r"\A10[0-9]{4}\z",
    # No end anchor: text after a date is accepted.
    "date": r"\A(200[0-9]|201[0-7])-(0[0-9]|1[0-2])-([0-2][0-9]|3[01])",
    "gender": r"\A(Male|Female)\n?\z",
    "ip_address": rf"\A{_OCTET}(\.{_OCTET}){{3}}\z",
    "amount": r"\A\$[0-9]{3,4}\.[0-9]{2}\z",
    "product_id": r"\A330[0-9]{3}\z",
    # No end anchor: any text may follow a known card name.
    "card_type": r"\A(" + "|".join(CARD_NAMES) + ")",
    "serial": r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\n?\z",
    "zone": r"\Azone[1-7]\n?\z",
}


def _matches(column: str) -> Column:
    return F.col(column).rlike(PATTERNS[column])


def valid_date(column: str = "date") -> Column:
    """Lenient calendar check: year 2000-2017, month 00-12, day 00-31,
    February capped at 29 and at 28 outside years divisible by 4."""
    value = F.col(column)
    year = F.substring(value, 1, 4).try_cast("int")
    day = F.substring(value, 9, 2).try_cast("int")
    bad_february = (F.substring(value, 6, 2) == "02") & ((day > 29) | ((day == 29) & (year % 4 != 0)))
    return value.rlike(PATTERNS["date"]) & ~bad_february


def valid_country(column: str = "country") -> Column:
    return F.col(column).isin(*COUNTRY_CODES)


def valid_vip(column: str = "vip") -> Column:
    return F.col(column).isin("true", "false")


_BUILDERS: dict[str, Callable[[], Column]] = {
    "member_id": lambda: _matches("member_id"),
    "date": valid_date,
    "country": valid_country,
    "gender": lambda: _matches("gender"),
    "ip_address": lambda: _matches("ip_address"),
    "amount": lambda: _matches("amount"),
    "vip": valid_vip,
    "product_id": lambda: _matches("product_id"),
    "card_type": lambda: _matches("card_type"),
    "serial": lambda: _matches("serial"),
    "zone": lambda: _matches("zone"),
}

RULE_NAMES: tuple[str, ...] = tuple(_BUILDERS)
"""Rule names, one per purchase field, in field order."""


def rule(name: str) -> Column:
    """The validity predicate of one rule; NULL fields are invalid."""
    return F.coalesce(_BUILDERS[name](), F.lit(False))


def audit_rules() -> dict[str, Column]:
    """All eleven rules, by name, in field order.

    Callers may extend the audit by adding their own ``{name: Column}``
    entries to this mapping before passing it to the audit operators.
    """
    return {name: rule(name) for name in RULE_NAMES}
