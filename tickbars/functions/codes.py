"""Code tables of the trade feed and columns that translate them.

The tables are small and fixed, so they become literal maps inside the
expression: no join, no broadcast, and Catalyst folds them into constants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tape codes and their labels.
TAPES: dict[int, str] = {
    1: "A-NYSE",
    2: "B-ARCA",
    3: "C-NASD",
}

# Venue (participant) codes used by `exchange` and `trf`, and their names.
VENUES: dict[int, str] = {
    1: "NYSE American, LLC",
    2: "Nasdaq OMX BX, Inc.",
    3: "NYSE National, Inc.",
    4: "FINRA Alternative Display Facility",
    5: "Unlisted Trading Privileges",
    6: "International Securities Exchange, LLC - Stocks",
    7: "Cboe EDGA",
    8: "Cboe EDGX",
    9: "NYSE Chicago, Inc.",
    10: "New York Stock Exchange",
    11: "NYSE Arca, Inc.",
    12: "Nasdaq",
    13: "Consolidated Tape Association",
    14: "Long-Term Stock Exchange",
    15: "Investors Exchange",
    16: "Cboe Stock Exchange",
    17: "Nasdaq Philadelphia Exchange LLC",
    18: "Cboe BYX",
    19: "Cboe BZX",
    20: "MIAX Pearl",
    21: "Members Exchange",
    62: "OTC Equity Security",
}

# Sale-condition codes and their labels. Codes missing here (0, 26, 39, 40,
# 42-51, 54, 56, 61, 72-255) are legal but unlabelled.
CONDITIONS: dict[int, str] = {
    1: "Acquisition",
    2: "Average Price Trade",
    3: "Automatic Execution",
    4: "Bunched Trade",
    5: "Bunched Sold Trade",
    6: "CAP Election",
    7: "Cash Sale",
    8: "Closing Prints",
    9: "Cross Trade",
    10: "Derivatively Priced",
    11: "Distribution",
    12: "Form T/Extended Hours",
    13: "Extended Hours (Sold Out Of Sequence)",
    14: "Intermarket Sweep",
    15: "Market Center Official Close",
    16: "Market Center Official Open",
    17: "Market Center Opening Trade",
    18: "Market Center Reopening Trade",
    19: "Market Center Closing Trade",
    20: "Next Day",
    21: "Price Variation Trade",
    22: "Prior Reference Price",
    23: "Rule 155 Trade (AMEX)",
    24: "Rule 127 (NYSE Only)",
    25: "Opening Prints",
    27: "Stopped Stock (Regular Trade)",
    28: "Re-Opening Prints",
    29: "Seller",
    30: "Sold Last",
    31: "Sold Last and Stopped Stock",
    32: "Sold (Out Of Sequence)",
    33: "Sold (Out of Sequence) and Stopped Stock",
    34: "Split Trade",
    35: "Stock Option",
    36: "Yellow Flag Regular Trade",
    37: "Odd Lot Trade",
    38: "Corrected Consolidated Close (per listing market)",
    41: "Trade Thru Exempt",
    52: "Contingent Trade",
    53: "Qualified Contingent Trade",
    55: "Opening Reopening Trade Detail",
    57: "Short Sale Restriction Activated",
    58: "Short Sale Restriction Continued",
    59: "Short Sale Restriction Deactivated",
    60: "Short Sale Restriction In Effect",
    62: "Financial Status - Bankrupt",
    63: "Financial Status - Deficient",
    64: "Financial Status - Delinquent",
    65: "Financial Status - Bankrupt and Deficient",
    66: "Financial Status - Bankrupt and Delinquent",
    67: "Financial Status - Deficient and Delinquent",
    68: "Financial Status - Deficient, Delinquent, and Bankrupt",
    69: "Financial Status - Liquidation",
    70: "Financial Status - Creations Suspended",
    71: "Financial Status - Redemptions Suspended",
}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _code_map(table: dict[int, str], code_type: str) -> Column:
    """Literal map from code to label, built as one SQL expression."""
    pairs = ", ".join(f"CAST({code} AS {code_type}), {_quote(label)}" for code, label in table.items())
    return F.expr(f"map({pairs})")


def _label_map(table: dict[int, str], code_type: str) -> Column:
    """Literal map from label to code, built as one SQL expression."""
    pairs = ", ".join(f"{_quote(label)}, CAST({code} AS {code_type})" for code, label in table.items())
    return F.expr(f"map({pairs})")


def tape_label(code: Column | str) -> Column:
    """Label of a tape code; null for an unknown code."""
    return F.try_element_at(_code_map(TAPES, "tinyint"), F.col(code) if isinstance(code, str) else code)


def tape_code(label: Column | str) -> Column:
    """Tape code of a label; null for an unknown label."""
    return F.try_element_at(_label_map(TAPES, "tinyint"), F.col(label) if isinstance(label, str) else label)


def venue_label(code: Column | str) -> Column:
    """Venue name of an `exchange` or `trf` code; null for null or unknown codes."""
    return F.try_element_at(_code_map(VENUES, "tinyint"), F.col(code) if isinstance(code, str) else code)


def venue_code(label: Column | str) -> Column:
    """Venue code of a venue name; null for an unknown name."""
    return F.try_element_at(_label_map(VENUES, "tinyint"), F.col(label) if isinstance(label, str) else label)


def condition_label(code: Column | str) -> Column:
    """Label of one sale-condition code; null when the code has none."""
    return F.try_element_at(_code_map(CONDITIONS, "smallint"), F.col(code) if isinstance(code, str) else code)


def condition_labels(conditions: Column | str) -> Column:
    """Label every code of a condition array, keeping length and order."""
    labels = _code_map(CONDITIONS, "smallint")
    arr = F.col(conditions) if isinstance(conditions, str) else conditions
    return F.transform(arr, lambda c: F.try_element_at(labels, c))


def condition_codes(labels: Column | str) -> Column:
    """Encode an array of condition labels back into codes."""
    codes = _label_map(CONDITIONS, "smallint")
    arr = F.col(labels) if isinstance(labels, str) else labels
    return F.transform(arr, lambda s: F.try_element_at(codes, s))
