"""Column expressions used across the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""

from featureworks.functions.numeric import exact_mean, exact_sum, nan_to_null, to_money_decimal
from featureworks.functions.text import (
    PROPERTY_KEYWORDS,
    customer_key,
    first_integer,
    keyword_classify,
    parse_decimal,
    parse_listing_date,
    parse_money,
)
from featureworks.functions.time import (
    business_hour_flag,
    day_of_week,
    weekend_flag,
    whole_days_between,
)

__all__ = [
    "PROPERTY_KEYWORDS",
    "business_hour_flag",
    "customer_key",
    "day_of_week",
    "exact_mean",
    "exact_sum",
    "first_integer",
    "keyword_classify",
    "nan_to_null",
    "parse_decimal",
    "parse_listing_date",
    "parse_money",
    "to_money_decimal",
    "weekend_flag",
    "whole_days_between",
]
