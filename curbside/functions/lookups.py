"""Fixed code lists of the city's parking data.

These values must match the source data's conventions exactly, so they are
written out in full rather than derived.
"""

from __future__ import annotations

# Borough codes in the order of their digits 1..5.
BOROUGH_CODES = ["NY", "BX", "K", "Q", "R"]

# Borough digit -> ticket code, full name, school letter and weather slug.
BOROUGH_DIGIT_TO_CODE = {1: "NY", 2: "BX", 3: "K", 4: "Q", 5: "R"}
BOROUGH_NAME_TO_DIGIT = {
    "manhattan": 1,
    "bronx": 2,
    "brooklyn": 3,
    "queens": 4,
    "staten island": 5,
}
SCHOOL_LETTER_TO_DIGIT = {"M": 1, "X": 2, "K": 3, "Q": 4, "R": 5}
WEATHER_SLUG_TO_CODE = {
    "manhattan": "NY",
    "bronx": "BX",
    "brooklyn": "K",
    "queens": "Q",
    "staten_island": "R",
}

# Violation-county spellings seen on tickets, by borough code (case-sensitive).
COUNTY_SPELLINGS = {
    "NY": ["NY", "MN", "MAN", "NEW Y", "NEWY", "NYC", "MH", "MS", "N", "P", "PBX", "USA", "VINIS"],
    "BX": ["BX", "BRONX", "Bronx"],
    "K": ["K", "BK", "Kings", "KINGS", "KING", "K   F"],
    "Q": ["Q", "QN", "Qns", "QNS", "QU", "QUEEN", "QUEENS"],
    "R": ["R", "ST", "Rich", "RICH", "RICHM", "RC", "103"],
}
# Spellings that are known to carry no borough.
COUNTY_NO_BOROUGH = ["A", "F", "ABX", "108", "00000"]

# Registration states and provinces accepted on a ticket (67 codes).
ALLOWED_STATES = (
    "AB AK AL AR AZ BC CA CO CT DC DE DP FL FO GA GV HI IA ID IL IN KS KY LA MA MB MD ME MI MN MO MS MT MX "
    "NB NC ND NE NF NH NJ NM NS NT NV NY OH OK ON OR PA PE QB RI SC SD SK TN TX UT VA VT WA WI WV WY YT"
).split()

# Plate types accepted on a ticket (87 codes).
ALLOWED_PLATE_TYPES = (
    "AGR AMB ARG ATD ATV AYG BOB BOT CBS CCK CHC CLG CMB CME CMH COM CSP DLR EDU FAR FPW GAC GFC GSC GSM HAC HAM HIF HIR "
    "HIS HOU HSM IRP ITP JCA JCL JSC JWV LMA LMB LMC LOC LTR LUA MCD MCL MED MOT NLM NYA NYC NYS OMF OML OMO OMR OMS OMT "
    "OMV ORC ORG PAS PHS PPH PSD RGC RGL SCL SNO SOS SPC SPO SRF SRN STA STG SUP THC TOW TRA TRC TRL USC USS VAS VPL WUG"
).split()

# Latest plausible model year of a ticketed vehicle.
MAX_VEHICLE_YEAR = 2024

# Years a parsed date may carry; others are treated as unparseable.
MIN_DATE_YEAR = 1678
MAX_DATE_YEAR = 2261
