"""Numeric parsing, and rounding that matches what subscribers expect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.functions import ColumnOrName, as_column

# Regexes for a meter reading, a GPS measurement and an integer.
READING_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

_LAST_EXACT_INTEGER = float(2**53)
_VELTKAMP_SPLITTER = float(2**27 + 1)


def parse_reading(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(READING_PATTERN), text.try_cast("double"))


def parse_meter_reading(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double, defaulting to 0, the sentinel for a missing reading."""
    return parse_reading(text).otherwise(0.0)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding spaces as a double, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign as `data_type`, returning null on invalid input or overflow."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text).try_cast(data_type)


def round_exact(number: ColumnOrName, places: int) -> Column:
    """Round a double's exact binary value half to even, to at most 11 decimal places. Non-finite values become null.

    `bround` uses the shortest decimal representation, so it rounds 0.35 to 0.4 even though the double is below
    0.35. `format_number` is correct but requires a string conversion. Scaling is only ambiguous when the product
    is an exact tie, which is then broken by the sign of the product's rounding error (Dekker, 1971).
    """
    number = as_column(number)
    scale = float(10**places)
    scaled = number * scale
    nearest = F.rint(scaled)
    split_product = number * _VELTKAMP_SPLITTER
    high_bits = split_product - (split_product - number)
    error = (high_bits * scale - scaled) + (number - high_bits) * scale
    return (
        F.when(
            F.abs(scaled - nearest) == 0.5,
            F.rint(scaled + F.signum(error) * 0.5) / scale,
        )
        .when(F.abs(scaled) < _LAST_EXACT_INTEGER, nearest / scale)
        .when(F.abs(number) < float("inf"), number)
    )


def format_fixed_point(number: ColumnOrName, places: int) -> Column:
    """Format a number with `places` decimals, rounding its shortest decimal representation half away from zero."""
    number = as_column(number)
    return F.when(number.isNotNull(), F.format_string(f"%.{places}f", number))
