"""Parsing numbers out of export text, and rounding half away from zero.

The exports hold numbers as text. A text counts as a number when, after trimming the spaces
around it, it is a plain decimal number -- optional sign, digits with an optional fraction,
optional exponent -- or one of the words nan, inf, infinity in any case. Spark's own cast
accepts more than that (Java float suffixes such as ``1d``, hexadecimal floats), so every
conversion here first checks the text against that grammar and only then casts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Grammar of a convertible number text (after trimming spaces), as Java regular expressions.
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
SPECIAL_TEXT = r"(?i)\A(?:[+-]?inf(?:inity)?|nan)\z"
WHOLE_TEXT = r"\A[+-]?[0-9]+\z"
DIGITS_TEXT = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the text converts to a double (NaN and infinities included); NULL for NULL."""
    t = F.trim(_col(c))
    return t.rlike(DECIMAL_TEXT) | t.rlike(SPECIAL_TEXT)


def text_to_double(c: Column | str) -> Column:
    """The double a number text denotes, else NULL (``19M`` and ``Varies with device`` give NULL).

    A column that is already numeric is cast directly.
    """
    c = _col(c)
    return F.when(is_number_text(c), F.trim(c).try_cast("double"))


def is_finite_number_text(c: Column | str) -> Column:
    """True when the text converts to a finite double; false for junk, nan, infinities and NULL."""
    c = _col(c)
    finite = F.trim(c).rlike(DECIMAL_TEXT) & (F.abs(text_to_double(c)) < F.lit(float("inf")))
    return F.coalesce(finite, F.lit(False))


def text_to_int(c: Column | str) -> Column:
    """A trimmed whole number (optional sign) that fits 32 bits, else NULL (``3.0M`` gives NULL)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_TEXT), t.try_cast("int"))


def digits_to_int(c: Column | str) -> Column:
    """Text made only of ASCII digits that fits 32 bits, else NULL; no trimming."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast("int"))


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars`` (``$1,299.00`` to ``1299.00``)."""
    return F.translate(_col(c), chars, "")


def _round_any_text(t: Column, scale: int) -> Column:
    """:func:`round_text_half_away` digit by digit, for trimmed texts of any length and exponent."""
    parts = r"\A([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"
    sign, whole, fraction, power = (F.regexp_extract(t, parts, i) for i in range(1, 5))
    # Move the point by the exponent; 400 places are beyond any double.
    shift = (
        F.when(power == "", F.lit(0))
        .when(power.try_cast("int").isNotNull(), F.greatest(F.least(power.try_cast("int"), F.lit(400)), F.lit(-400)))
        .otherwise(F.when(power.startswith("-"), F.lit(-400)).otherwise(F.lit(400)))
    )
    zeros = F.repeat(F.lit("0"), F.lit(400))
    digits = F.concat(F.when(shift < 0, zeros).otherwise(F.lit("")), whole, fraction,
                      F.when(shift > 0, zeros).otherwise(F.lit("")), F.lit("0" * (scale + 1)))
    point = F.length(whole) + shift + F.when(shift < 0, F.lit(400)).otherwise(F.lit(0))
    kept = F.regexp_replace(F.substring(digits, F.lit(1), point + scale), r"\A0+(?=[0-9])", "")
    up = F.substring(digits, point + scale + 1, F.lit(1)) >= "5"
    units = F.concat(F.lit("0"), kept).try_cast(DecimalType(38, 0)) + up.cast("int").cast(DecimalType(1, 0))
    # Read as a text again: dividing a long number by a power of ten can miss the nearest double.
    size = F.concat(units.cast("string"), F.lit(f"E-{scale}")).try_cast("double")
    rounded = F.when(sign == "-", -size).otherwise(size)
    # Numbers of 38 digits or more are whole as doubles.
    return F.when(t.rlike(DECIMAL_TEXT), F.coalesce(rounded, text_to_double(t))).otherwise(text_to_double(t)) + F.lit(0.0)


def round_text_half_away(c: Column | str, scale: int) -> Column:
    """Round the decimal value written in a number text to ``scale`` places, half away from zero.

    The written decimal is rounded, not its nearest double, so ``0.55`` gives 0.6 and
    ``-0.25`` gives -0.3. Only the first dropped digit decides, however many follow. NaN and
    infinities stay as they are. Zero is always 0.0, never -0.0. Non-number text gives NULL.

    As later digits don't matter, a plain number is cut behind that digit. What is left has few enough
    digits for the double and its usual rounding to be exact. All other texts are rounded digit by digit,
    in a lambda: Spark compiles that apart, else its length would slow down the plain numbers too.
    """
    t = F.trim(_col(c))
    cut = F.regexp_extract(t, rf"\A([+-]?[0-9]{{0,9}}\.[0-9]{{1,{scale + 1}}})[0-9]*\z", 1)
    rest = F.transform(F.array(t), lambda x: _round_any_text(x, scale))[0]
    return F.coalesce(F.round(cut.try_cast("double"), scale), rest) + F.lit(0.0)
