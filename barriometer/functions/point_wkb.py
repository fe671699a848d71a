"""Reading Points and MultiPoints from WKB with built-in expressions only.

Facility layers are by far the largest tables, so their geometry is decoded in generated code and never
crosses to a Python worker. A *record* is the WKB of one point: byte order, type, x and y.
"""

from __future__ import annotations

RECORD_BYTES = 21

_POINT_HEADERS = "(X'0101000000', X'0000000001')"
_ONE_MEMBER_HEADERS = "(X'010400000001000000', X'000000000400000001')"
_LITTLE_NAN = "(?!0{12}F0).{12}F.[7F]F"
_BIG_NAN = "[7F]FF(?!0{13}).{13}"
_EMPTY_RECORD = f"0101000000(?=(?:.{{16}})?{_LITTLE_NAN}).{{32}}|0000000001(?=(?:.{{16}})?{_BIG_NAN}).{{32}}"
_RECORD = "(?:0101000000|0000000001).{32}"
_IMPLICIT_BIT = 1 << 52


def kind(wkb: str) -> str:
    """``Point`` or ``MultiPoint``, even when empty; null for anything else."""
    return f"if({records(wkb)} IS NULL, NULL, if(length({wkb}) = {RECORD_BYTES}, 'Point', 'MultiPoint'))"


def may_have_multiple_points(wkb: str) -> str:
    """True if the value is longer than a one-member MultiPoint."""
    return f"coalesce(length({wkb}) > {9 + RECORD_BYTES}, false)"


def records(wkb: str) -> str:
    """The members' records, one after the other; null if unreadable. Of several members, empty ones are left out."""
    members = f"((length({wkb}) - 9) DIV {RECORD_BYTES})"
    count = f"lpad(hex({members}), 8, '0')"
    headers = f"'0000000004' || {count}, '0104000000' || regexp_replace({count}, '(..)(..)(..)(..)', '$4$3$2$1')"
    found = f"regexp_extract_all(hex(substring({wkb}, 10)), '{_EMPTY_RECORD}|({_RECORD})', 1)"
    return f"""CASE
        WHEN length({wkb}) = {RECORD_BYTES} AND substring({wkb}, 1, 5) IN {_POINT_HEADERS}
        THEN {wkb}
        WHEN length({wkb}) = {9 + RECORD_BYTES} AND substring({wkb}, 1, 9) IN {_ONE_MEMBER_HEADERS}
            AND substring({wkb}, 10, 5) IN {_POINT_HEADERS}
        THEN substring({wkb}, 10)
        WHEN length({wkb}) % {RECORD_BYTES} = 9 AND hex(substring({wkb}, 1, 9)) IN ({headers})
            AND size({found}) = {members}
        THEN unhex(array_join({found}, ''))
    END"""


def ordinate_steps(record: str) -> list[dict[str, str]]:
    """Successive projections that turn a record into the doubles ``_x`` and ``_y``.

    NaN becomes null. So does a null record, which is read as all ones to spare the later steps their null checks.
    """
    starts = {"_x": 6, "_y": 14}
    big_endian = f"substring({record}, 1, 1) = X'00'"
    return [
        {
            f"{name}_word": f"coalesce(bigint(conv(hex(substring({record}, {at}, 8)), 16, -10)), -1)"
            for name, at in starts.items()
        },
        {
            f"{name}_bits": f"if({big_endian}, {name}_word, {_reverse_bytes(f'{name}_word')})"
            for name in starts
        },
        {name: _double_from_bits(f"{name}_bits") for name in starts},
    ]


def _reverse_bytes(word: str) -> str:
    return " | ".join(
        f"shiftleft(shiftright({word}, {shift}) & 255, {56 - shift})"
        for shift in range(0, 64, 8)
    )


def _double_from_bits(bits: str) -> str:
    """The IEEE 754 value of a bit pattern. Scaling a 53-bit integer by a power of two is exact."""
    exponent = f"(shiftright({bits}, 52) & 2047)"
    fraction = f"({bits} & {_IMPLICIT_BIT - 1})"
    return f"""if({bits} < 0, -1D, 1D) * CASE {exponent}
        WHEN 2047 THEN if({fraction} = 0, double('inf'), NULL)
        WHEN 0 THEN {fraction} * pow(2, -1074)
        ELSE ({fraction} + {_IMPLICIT_BIT}) * pow(2, {exponent} - 1075)
    END"""
