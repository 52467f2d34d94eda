"""Column expressions shared by the operators."""

from stockwise.functions.classes import abc_class, xyz_class
from stockwise.functions.numeric import round_ratio, sample_stddev_from_moments
from stockwise.functions.parsing import (
    fold_code,
    iso_date,
    plain_decimal,
    plain_integer,
)

__all__ = [
    "abc_class",
    "xyz_class",
    "round_ratio",
    "sample_stddev_from_moments",
    "fold_code",
    "iso_date",
    "plain_decimal",
    "plain_integer",
]
