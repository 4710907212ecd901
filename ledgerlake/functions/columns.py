"""Scalar column expressions used across reports, checks and ingestion.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) takes in white space beyond ASCII, such as the no-break space.
_LEADING_TRAILING_SPACE = r"(?U)\A\s+|\s+\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_roubles(amount, rate) -> Column:
    """Amount in the row's currency times its rate to roubles, as a double."""
    return col(amount).cast("double") * col(rate)


def round_half_even(x, scale: int = 0) -> Column:
    """Round a double to ``scale`` places, ties to the even neighbour.

    The last bits of a sum depend on the order of its parts. A value that
    differs from a tie in no more than these (about 15 digits agree) is one.
    """
    moved = col(x) * float(10 ** scale)
    below = F.floor(moved)
    even = F.when(below % 2 == 0, below).otherwise(below + 1)
    tie = (F.abs(moved) < 1e15) & (F.abs(moved - below - 0.5) <= F.abs(moved) * 5e-15)
    return F.when(tie, even / float(10 ** scale)).otherwise(F.bround(col(x), scale))


def mean_half_away(total, count) -> Column:
    """Exact mean total / count of an integer column, rounded half away from zero.

    Computed with whole numbers, so no floating-point error can move a tie:
    -25 / 2 gives -13 and 25 / 2 gives 13. Null when count is zero.
    """
    t = col(total).cast("decimal(38,0)")
    n = col(count).cast("decimal(38,0)")
    numerator = F.abs(t) * 2 + n
    denominator = n * 2
    # floor division without any fractional intermediate: (a - a mod b) / b is exact
    magnitude = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")
    return F.when(n > 0, F.when(t < 0, -magnitude).otherwise(magnitude))


def city_of(place) -> Column:
    """Text of place before its first comma: untouched, '' with no comma, null for null."""
    p = col(place)
    return F.substring(p, F.lit(1), F.greatest(F.instr(p, ",") - 1, F.lit(0)))


def trimmed(s) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col(s), _LEADING_TRAILING_SPACE, "")


def month_start(d) -> Column:
    return F.trunc(col(d), "month")


def whole_months(start, end) -> Column:
    """Whole calendar months from start to end (Jan 31 to Feb 28 is 0); 0 when end is not later."""
    s, e = col(start), col(end)
    months = ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)
              - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0))
    return F.when(s.isNull() | e.isNull(), F.lit(None).cast("int")).when(e <= s, F.lit(0)).otherwise(months.cast("int"))


def full_years(birth, as_of) -> Column:
    """Completed years from a birth date to a day."""
    b, a = col(birth), col(as_of)
    before_birthday = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


# ---------------------------------------------------------------- feed fields

def is_blank(s) -> Column:
    """True for null text or text made only of white space."""
    return col(s).isNull() | (trimmed(s) == "")


def feed_date(s) -> Column:
    """Parse the feed's day/month/year text; null when it is not a real date.

    White space is ignored, the three parts must be whole numbers, and the
    year is 2000 plus the last part ('2/8/23' is 2023-08-02, '1/1/5' is
    2005-01-01). An impossible day such as '31/2/23' gives null.
    """
    t = F.regexp_replace(col(s), r"\s", "")
    parts = F.split(t, "/")
    day = F.try_element_at(parts, F.lit(1)).try_cast("int")
    month = F.try_element_at(parts, F.lit(2)).try_cast("int")
    year = F.try_add(F.try_element_at(parts, F.lit(3)).try_cast("int"), F.lit(2000))
    shaped = t.rlike(r"\A[0-9]+/[0-9]+/[0-9]+\z")
    in_range = (year <= 9999) & month.between(1, 12) & day.between(1, 31)
    made = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.when(shaped & in_range, made)


def feed_amount_text(s) -> Column:
    return trimmed(s)


def feed_amount_ok(s) -> Column:
    """True when the trimmed text is an optional sign, digits and an optional fraction."""
    return F.coalesce(feed_amount_text(s).rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), F.lit(False))


def feed_amount_value(s) -> Column:
    """The parsed amount as a double, unrounded; null when the text is not a number."""
    return F.when(feed_amount_ok(s), feed_amount_text(s).cast("double"))


def feed_amount_rounded(s) -> Column:
    """The amount rounded half away from zero, as a long, decided on the text itself.

    Only the whole part and the first fractional digit matter, so a long
    fraction such as 2.4999999999 cannot be pushed over the tie by a cast.
    Null when the text is not a number or the whole part has over 20 digits.
    """
    a = feed_amount_text(s)
    whole = F.regexp_extract(a, r"^[+-]?([0-9]+)", 1).try_cast("decimal(20,0)")
    first_fraction = F.regexp_extract(a, r"\.([0-9])", 1)
    bump = F.when(first_fraction >= F.lit("5"), F.lit(1)).otherwise(F.lit(0))
    magnitude = whole + bump
    signed = F.when(a.startswith("-"), -magnitude).otherwise(magnitude)
    return F.when(feed_amount_ok(s), signed)


def fits_int(x) -> Column:
    """Whether a whole number is one of 32 bits; false for null."""
    return F.coalesce(col(x).between(-2147483648, 2147483647), F.lit(False))


# ------------------------------------------------------------ client contacts

def normalized_phone(phone) -> Column:
    """Phone text without '-', '(', ')' and spaces; null stays null."""
    return F.regexp_replace(col(phone), r"[-() ]", "")


def phone_ok(phone) -> Column:
    return F.coalesce(normalized_phone(phone).rlike(r"\A[0-9]{11}\z"), F.lit(False))


def email_ok(email) -> Column:
    """Trimmed e-mail with one '@', text before it, a '.' after it and no white space."""
    return F.coalesce(trimmed(email).rlike(r"(?U)\A[^@\s]+@[^@\s]*\.[^@\s]*\z"), F.lit(False))
