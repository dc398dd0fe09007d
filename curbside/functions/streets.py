"""Street-name normalisation profiles and address helpers.

Each profile is an ordered list of rewrite rules applied after lower-casing.
A rule is literal (`lit`) or a Java regular expression (`re`); all rules
replace every occurrence. The rules are folded into one nested expression, so
normalisation runs in generated JVM code with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base rules for business street names, in order: (kind, pattern, replacement).
BUSINESS_RULES = [
    ("re", r"\s+", " "),
    ("re", r"(\d+)(st|nd|rd|th)", "$1"),
    ("lit", " ave. ", " avenue "),
    ("lit", " ave ", " avenue "),
    ("re", r" ave$", " avenue"),
    ("lit", " st ", " street "),
    ("re", r" st$", " street"),
    ("lit", "st.", "st"),
    ("re", r"^w ", "west "),
    ("re", r" w$", " west"),
    ("re", r"^e ", "east "),
    ("re", r"blvd", "boulevard"),
    ("re", r" rd$", " road"),
    ("re", r" rd ", " road "),
    ("re", r"saint", "st"),
    ("re", r" pl$", " place"),
    ("re", r"pkwy", "parkway"),
    ("re", r" dr$", " drive"),
    ("re", r"^s ", "south "),
    ("re", r" cir$", " circle"),
    ("re", r" ter$", " terrace"),
    ("re", r" expy$", " expressway"),
    ("re", r" hwy$", " highway"),
]

# Extra rule shared by both event profiles.
ALFRED_E_RULE = ("re", r"alfred e\.", "alfred e")

# Park venue names as written on park events -> as written in the street dictionary.
PARK_VENUE_RULES = [
    ("re", r"flushing meadows corona park pool & rink", "flushing meadows corona park"),
    ("re", r"st james recreation center", "st james park recreation center"),
    ("re", r"thomas jefferson recreation center", "thomas jefferson rec center"),
    ("re", r"j. hood wright recreation center", "hood wright recreation center"),
    ("re", r"jackie robinson recreation center", "jackie robinson rec center"),
]

PARK_EVENT_RULES = BUSINESS_RULES + [ALFRED_E_RULE] + PARK_VENUE_RULES
PERMITTED_EVENT_RULES = BUSINESS_RULES + [ALFRED_E_RULE]

# Attraction addresses: whitespace is collapsed beforehand, dotted abbreviations
# are expanded, and spelled-out ordinals become digits.
ATTRACTION_RULES = [
    ("re", r"(\d+)(st|nd|rd|th)", "$1"),
    ("lit", " ave. ", " avenue "),
    ("lit", " ave ", " avenue "),
    ("re", r" ave$", " avenue"),
    ("lit", " st ", " street "),
    ("re", r" st$", " street"),
    ("re", r"st\.$", "street"),
    ("re", r" st\. ", " street "),
    ("re", r"^w ", "west "),
    ("re", r" w\.", " west"),
    ("re", r" w$", " west"),
    ("re", r"^e\. ", "east "),
    ("re", r"^e ", "east "),
    ("re", r"blvd\.", "boulevard"),
    ("re", r"blvd", "boulevard"),
    ("re", r" rd$", " road"),
    ("re", r" rd\.", " road "),
    ("re", r" rd ", " road "),
    ("re", r"saint", "st"),
    ("re", r" pl$", " place"),
    ("re", r"pkwy", "parkway"),
    ("re", r" dr$", " drive"),
    ("re", r"^s ", "south "),
    ("re", r" cir$", " circle"),
    ("re", r" ter$", " terrace"),
    ("re", r" expy$", " expressway"),
    ("re", r" hwy$", " highway"),
    ("re", r"\bfifth\b", "5"),
    ("re", r"\beight\b", "8"),
]

# School addresses: only whitespace, ordinals and two dotted abbreviations.
SCHOOL_RULES = [
    ("re", r"\s+", " "),
    ("re", r"(\d+)(st|nd|rd|th)", "$1"),
    ("lit", "st.", "st"),
    ("lit", "ave.", "avenue"),
]

# Ticket street names of the newer yearly files: base rules plus shortened words.
TICKET_RULES = BUSINESS_RULES + [
    ("re", r" p ", " place "),
    ("re", r" n$", " north"),
    ("re", r" pk$", " park"),
    ("re", r"^pk ", "park "),
    ("re", r" ft ", " fort "),
    ("re", r"plygn$", "playground"),
    ("re", r"plygrn$", "playground"),
]

PROFILES = {
    "business": BUSINESS_RULES,
    "park_events": PARK_EVENT_RULES,
    "permitted_events": PERMITTED_EVENT_RULES,
    "attractions": ATTRACTION_RULES,
    "schools": SCHOOL_RULES,
    "tickets": TICKET_RULES,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apply_rules(c, rules) -> Column:
    """Apply rewrite rules in order to an already lower-cased column."""
    out = _col(c)
    for kind, pattern, repl in rules:
        if kind == "lit":
            out = F.replace(out, F.lit(pattern), F.lit(repl))
        else:
            out = F.regexp_replace(out, pattern, repl)
    return out


def normalize_street(c, profile: str = "business") -> Column:
    """Lower-case and rewrite a street name by one of the named profiles."""
    if profile == "permitted_events":
        return apply_rules(location_prefix(F.lower(_col(c))), PROFILES[profile])
    return apply_rules(F.lower(_col(c)), PROFILES[profile])


def dictionary_name(c) -> Column:
    """Street-dictionary form of a name: trimmed, lower-cased, single-spaced."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), r"\s+", " ")


def location_prefix(c) -> Column:
    """Text before the first ' between' or ':', whichever comes first."""
    return F.regexp_replace(_col(c), r"(?s)( between|:).*$", "")


def strip_house_number(c, mode: str = "digits") -> Column:
    """Drop the house number: leading digits (`digits`) or the first token (`token`)."""
    col = _col(c)
    if mode == "digits":
        return F.trim(F.regexp_replace(F.regexp_replace(col, r"^\s*\d*", ""), r"\s+", " "))
    if mode == "token":
        return F.regexp_replace(col, r"^\s*\S+\s*", "")
    raise ValueError("mode must be 'digits' or 'token'")


# Place names searched in an attraction address, in priority order, with the
# borough digit each one means.
ADDRESS_PLACES = [
    ("Manhattan", 1),
    ("New York", 1),
    ("Brooklyn", 3),
    ("Bronx", 2),
    ("Queens", 4),
    ("Staten Island", 5),
]


def split_address_borough(c) -> tuple[Column, Column]:
    """(street text, borough digit) of a free-form address.

    The address is cut at the first five-digit run (the ZIP). The borough is the
    first listed place name found, by priority, not position; the street is the
    text before that name, without trailing commas or spaces. No place gives
    nulls.
    """
    before_zip = F.regexp_replace(_col(c), r"(?s)\d{5}.*$", "")
    borough = F.lit(None).cast("int")
    street = F.lit(None).cast("string")
    for name, digit in reversed(ADDRESS_PLACES):
        found = F.instr(before_zip, name) > 0
        borough = F.when(found, F.lit(digit)).otherwise(borough)
        street = F.when(found, F.substring_index(before_zip, name, 1)).otherwise(street)
    street = F.regexp_replace(street, r"[,\s]+$", "")
    return street, borough


def token_sort_key(c) -> Column:
    """Comparison key of the fuzzy matcher: lower-case, punctuation to spaces,
    tokens sorted and joined by one space."""
    cleaned = F.regexp_replace(F.lower(_col(c)), r"(?U)\W", " ")
    tokens = F.filter(F.split(F.trim(cleaned), r"\s+"), lambda t: t != "")
    return F.array_join(F.array_sort(tokens), " ")
