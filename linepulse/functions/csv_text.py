"""Spark SQL expressions for strict RFC 4180 CSV parsing and type casting.

Spark's CSV reader tolerates malformed quotes, parses values such as ' 12', 'NaN' or '1d' as numbers, and
can't report which field is invalid. Use these expressions when a load must reject exactly the malformed lines.
Each function takes and returns SQL strings, since the loader combines many of them in one projection.
"""

from __future__ import annotations

from typing import Literal

# Possessive quantifiers keep matching linear, with no recursion, on fields of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r'[^",\r\n]*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AFTER_COMMA = f',"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?'
_UNCLOSED_QUOTE = f'(?:{_FIELD},)*+"{_QUOTED_TEXT}'
_MULTILINE_PATTERNS = {
    "first": _UNCLOSED_QUOTE,
    "middle": f'{_QUOTED_TEXT}(?:",{_UNCLOSED_QUOTE})?',
    "last": rf'{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?',
}

# Accepted literal formats for each column type.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"[-+]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][-+]?[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
# Bit flag for each inferable type, in order of preference.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4}


def split_record(line: str) -> str:
    """Split a line into fields and strip their enclosing quotes. Return null for a malformed record.

    Embedded quotes remain doubled; use `unescape` or `try_cast_field` to get the final value.
    """
    return rf"""CASE
        WHEN NOT (contains({line}, '"') OR contains({line}, '\r') OR contains({line}, '\n'))
            THEN split({line}, ',', -1)
        WHEN {line} RLIKE r'{_RECORD}'
            THEN regexp_extract_all(concat(',', {line}), r'{_FIELD_AFTER_COMMA}', 1)
    END"""


def has_odd_quotes(line: str) -> str:
    """Check whether a line has unbalanced quotes and therefore can't be a complete record."""
    return f"""contains({line}, '"') AND (octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1"""


def matches_multiline_part(line: str, part: Literal["first", "middle", "last"]) -> str:
    """Check whether a line is valid as the given `part` of a multiline record with quoted line breaks."""
    return rf"{line} RLIKE r'\A{_MULTILINE_PATTERNS[part]}\z'"


def unescape(field: str) -> str:
    return f"""replace({field}, '""', '"')"""


def is_castable(field: str, data_type: str) -> str:
    """Check whether a field is valid for `data_type`: a bigint, a finite double or a calendar date."""
    if data_type == "date":
        return f"{try_cast_field(field, data_type)} IS NOT NULL"
    if data_type == "double":
        # Overflow requires an exponent or hundreds of digits, so most values can skip the cast.
        cannot_overflow = f"octet_length({field}) < 300 AND NOT contains({field}, 'e') AND NOT contains({field}, 'E')"
        return f"{_matches_type_pattern(field, data_type)} AND ({cannot_overflow} OR {try_cast_field(field, data_type)} IS NOT NULL)"
    return _matches_type_pattern(field, data_type)


def candidate_type_mask(field: str) -> str:
    """Return a bitmask of a field's valid types, to aggregate with `bit_and`. A bigint is also a valid double."""
    type_masks = _TYPE_BITS | {"bigint": _TYPE_BITS["bigint"] | _TYPE_BITS["double"]}
    return f"CASE {' '.join(f'WHEN {is_castable(field, data_type)} THEN {bits}' for data_type, bits in type_masks.items())} ELSE 0 END"


def narrowest_type(bits: str) -> str:
    """Return the preferred type name in a `candidate_type_mask` bitmask, or 'string' if the mask is 0 or null."""
    cases = (
        f"WHEN {bits} & {bit} > 0 THEN '{data_type}'"
        for data_type, bit in _TYPE_BITS.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'string' END"


def try_cast_field(field: str, data_type: str) -> str:
    """Cast a non-empty field to `data_type`, returning null if it is invalid."""
    if data_type == "string":
        return unescape(field)
    cast_expr = f"try_cast({field} AS {data_type})"
    is_finite = (
        f" AND abs({cast_expr}) < double('inf')" if data_type == "double" else ""
    )
    return f"CASE WHEN {_matches_type_pattern(field, data_type)}{is_finite} THEN {cast_expr} END"


def _matches_type_pattern(field: str, data_type: str) -> str:
    return rf"{field} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z'"
