"""Strict parsing of one response body: its shape and fields, or the arrivals it lists. Runs inside Arrow batches.

This module imports nothing from the package, and it is registered to be pickled by value, so executors
need no copy of the package to run it.
"""

from __future__ import annotations

import json
import re

import pandas as pd


class Whole(str):
    """A JSON number without fraction or exponent, as written: its digits may be more than int() converts."""


class Broken(str):
    """A JSON number with a fraction or an exponent, as written."""


_TYPE_NAMES = {Whole: "int", Broken: "float", str: "str", list: "list", dict: "dict"}

#: Fields of an arrival as the service names them, and their names in the arrivals table.
NUMBER_FIELDS = {"HatNumarasi": "route_number", "HattinYonu": "direction", "KalanDurakSayisi": "stops_away", "OtobusId": "bus_id",
                 "KoorX": "coord_x", "KoorY": "coord_y"}
FLAG_FIELDS = {"BisikletAparatliMi": "bike_rack", "EngelliMi": "accessible"}
NAME_FIELD = "HatAdi"


def _reject_constant(name):
    raise ValueError("not JSON: " + name)


def storable(text: str) -> str:
    """The text with lone halves of surrogate pairs, which UTF-8 can't hold, written as escapes such as \\ud800."""
    return text.encode("utf-8", "backslashreplace").decode()


_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*"'
_TOKEN = re.compile(rf"[ \t\n\r]*(?:({_STRING})|(-?(?:0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?)|(true|false|null)|([\[\]{{}},:]))")


def _parse_nested(text: str):
    """`json.loads` for bodies nested too deeply for it: the same values, with an explicit stack."""
    holder: list = []
    open_values, keys, expected, at = [holder], [None], "value", 0
    end = len(text.rstrip(" \t\n\r"))
    while at < end:
        token = _TOKEN.match(text, at)
        if token is None:
            raise ValueError("not JSON")
        at = token.end()
        string, number, fraction, exponent, word, mark = token.groups()
        top = open_values[-1]
        if mark is None or mark in "[{":
            if expected in ("key", "key or end") and string is not None:
                keys[-1], expected = json.loads(string), "colon"
                continue
            if expected not in ("value", "value or end"):
                raise ValueError("not JSON")
            value = ([] if mark == "[" else {} if mark else json.loads(string) if string is not None
                     else {"true": True, "false": False, "null": None}[word] if word
                     else (Broken if fraction or exponent else Whole)(number))
            if isinstance(top, dict):
                top[keys[-1]] = value
            else:
                top.append(value)
            if mark:
                open_values.append(value)
                keys.append(None)
                expected = "value or end" if mark == "[" else "key or end"
            else:
                expected = "comma or end"
        elif mark == ":" and expected == "colon":
            expected = "value"
        elif mark == "," and expected == "comma or end" and len(open_values) > 1:
            expected = "key" if isinstance(top, dict) else "value"
        elif mark in "]}" and expected.endswith("or end") and len(open_values) > 1 and isinstance(top, dict) == (mark == "}"):
            open_values.pop()
            keys.pop()
            expected = "comma or end"
        else:
            raise ValueError("not JSON")
    if len(open_values) != 1 or len(holder) != 1:
        raise ValueError("not JSON")
    return holder[0]


def parse(body: str):
    """The value of a JSON text, numbers as written; a text that isn't strictly JSON raises ValueError."""
    try:
        return json.loads(body, parse_constant=_reject_constant, parse_int=Whole, parse_float=Broken)
    except RecursionError:
        return _parse_nested(body)


def type_name(value) -> str:
    """Python type name of a parsed JSON value, as reported by the probe."""
    if value is None:
        return "NoneType"
    if isinstance(value, bool):
        return "bool"
    return _TYPE_NAMES[type(value)]


def profile_body(body):
    """(valid, shape, field names, field type names) of one body.

    Invalid JSON (including NaN, Infinity and trailing text) gives (False, 'none', None, None). Fields come
    from a non-empty object, or from a non-empty list's first element when that is an object; keys keep
    document order. Empty containers and scalars have no fields.
    """
    if body is None:
        return None, None, None, None
    try:
        doc = parse(body)
    except ValueError:
        return False, "none", None, None
    if isinstance(doc, list):
        shape = "list" if doc else "empty"
        target = doc[0] if doc and isinstance(doc[0], dict) else None
    elif isinstance(doc, dict):
        shape = "object" if doc else "empty"
        target = doc if doc else None
    else:
        shape, target = "none", None
    if target is None:
        return True, shape, None, None
    names = {}
    for name in target:
        stored = storable(name)
        while stored in names or stored != name and stored in target:
            stored = "\\" + stored  # different names stay different
        names[stored] = None
    return True, shape, list(names), [type_name(v) for v in target.values()]


def profile_bodies(bodies: pd.Series) -> pd.DataFrame:
    """Vectorised entry point: one profile row per body of an Arrow batch."""
    rows = [profile_body(b) for b in bodies]
    return pd.DataFrame(rows, columns=["valid", "shape", "names", "types"])


def arrivals_in(body: str | None):
    """(valid, is_array, arrivals) of one body: a dict for each object in its array, with its position from 1.

    Numbers and text that may hold one come as written, or as null; typing them is left to the caller.
    """
    if body is None:
        return {"valid": False, "is_array": False, "arrivals": []}
    try:
        doc = parse(body)
    except ValueError:
        return {"valid": False, "is_array": False, "arrivals": []}
    found = []
    for position, item in enumerate(doc if isinstance(doc, list) else [], 1):
        if isinstance(item, dict):
            row = {"position": position}
            for field, name in NUMBER_FIELDS.items():
                value = item.get(field)
                row[name] = storable(str(value)) if isinstance(value, str) else None
            for field, name in FLAG_FIELDS.items():
                value = item.get(field)
                row[name] = value if isinstance(value, bool) else None
            name = item.get(NAME_FIELD)
            row["route_name"] = storable(name) if type(name) is str else None
            found.append(row)
    return {"valid": True, "is_array": isinstance(doc, list), "arrivals": found}
