"""Column expressions: text cleaning, features and predictions."""

from launchbay.functions.cleaning import (
    clean_flag,
    clean_money,
    clean_percentage,
    flag_is_unusual,
    read_number,
    remove_first,
)
from launchbay.functions.features import as_double, feature_columns, linear_prediction

__all__ = [
    "as_double",
    "clean_flag",
    "clean_money",
    "clean_percentage",
    "feature_columns",
    "flag_is_unusual",
    "linear_prediction",
    "read_number",
    "remove_first",
]
