"""Column expressions shared by the jobs. All are native Spark expressions, so they run inside whole-stage codegen."""

from transitlens.functions.coords import in_box, repair_coordinate
from transitlens.functions.ids import parse_stop_id
from transitlens.functions.routes import (
    invalid_routes, natural_route_key, numeric_route_key, split_route_tokens, valid_routes,
)
from transitlens.functions.text import ascii_lower, is_blank, null_cell, trim_ws

__all__ = [
    "ascii_lower", "in_box", "invalid_routes", "is_blank", "natural_route_key", "null_cell",
    "numeric_route_key", "parse_stop_id", "repair_coordinate", "split_route_tokens", "trim_ws",
    "valid_routes",
]
