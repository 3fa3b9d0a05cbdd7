"""Default cleaning rules for the situation-report feed, kept as plain data.

Exclusions test case-sensitive substrings of the raw labels; recodes replace a
whole label.  Users may pass their own `CleaningRules`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Rows about ships and events, which belong to no place, are dropped.
EXCLUDED_PROVINCE_SUBSTRINGS = ("Grand Princess", "Diamond Princess", "Cruise Ship")
EXCLUDED_COUNTRY_SUBSTRINGS = ("Grand Princess", "Diamond Princess", "MS Zaandam", "Summer Olympics 2020")

# Old or alternative country spellings and the lookup's spelling.
COUNTRY_RECODES = {
    "Mainland China": "China",
    "Macau": "China",
    "Hong Kong": "China",
    "South Korea": "Korea, South",
    "Iran (Islamic Republic of)": "Iran",
    "UK": "United Kingdom",
}

# Province labels: pseudo-provinces become NULL (country-wide), city labels map to
# their province, and country names used as provinces become ''.
PROVINCE_RECODES = {
    "Unknown": None,
    "Recovered": None,
    "Repatriated Travellers": None,
    "Port Quarantine": None,
    "External territories": None,
    "London, ON": "Ontario",
    "Toronto, ON": "Ontario",
    "Denmark": "",
    "France": "",
    "Netherlands": "",
    "Taiwan": "",
    "UK": "",
    "United Kingdom": "",
}

# A lookup key typed without the space after the comma, and its repair.
LOOKUP_KEY_FIXES = {"Northwest Territories,Canada": "Northwest Territories, Canada"}


@dataclass(frozen=True)
class CleaningRules:
    excluded_province_substrings: tuple[str, ...] = EXCLUDED_PROVINCE_SUBSTRINGS
    excluded_country_substrings: tuple[str, ...] = EXCLUDED_COUNTRY_SUBSTRINGS
    country_recodes: dict = field(default_factory=lambda: dict(COUNTRY_RECODES))
    province_recodes: dict = field(default_factory=lambda: dict(PROVINCE_RECODES))
    lookup_key_fixes: dict = field(default_factory=lambda: dict(LOOKUP_KEY_FIXES))


DEFAULT_RULES = CleaningRules()


@dataclass(frozen=True)
class Conventions:
    """Choices the feed leaves open, with the dashboard's defaults.

    all_null_sum_is_zero: a sum over only NULL counts is 0 (False keeps NULL, so
        "not reported" stays apart from "zero").
    null_codes_match: the continent join treats a NULL iso3 as equal to a NULL
        code in the continent list (False: SQL equality, the continent is NULL).
    zero_divisor: "null" makes a rate with a zero divisor NULL; "inf" gives +inf
        or -inf, and NaN for 0/0, as floating-point division does.
    """

    all_null_sum_is_zero: bool = True
    null_codes_match: bool = False
    zero_divisor: str = "null"

    def __post_init__(self):
        if self.zero_divisor not in ("null", "inf"):
            raise ValueError(f"zero_divisor must be 'null' or 'inf', not {self.zero_divisor!r}")


DEFAULT_CONVENTIONS = Conventions()
