"""Column helpers: exact half-up ratio rounding, hashed normal draws and tail probabilities."""

from splitlens.functions.draws import hashed_normal
from splitlens.functions.numeric import round_ratio, round_ratio_int, round_value, unscaled

__all__ = ["hashed_normal", "round_ratio", "round_ratio_int", "round_value", "unscaled"]
