"""Column helpers that turn dirty text into typed values.

Every helper is a plain ``Column -> Column`` expression built from Spark's
built-in functions, so it runs inside whole-stage code generation and gives
the same answer whether ANSI mode is on or off: nothing here can raise on bad
input, it yields NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A logged event time: four-digit year, then one- or two-digit month, day,
# hour, minute and second, e.g. "2015-4-21 14:32:21". \z anchors at the very
# end so a trailing newline is not accepted.
DATETIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent ("72", "-5", "59.9", "1e2", "2007.0").
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# A strict integer: optional sign and digits only.
STRICT_INT_PATTERN = r"^[+-]?\d+\z"

# Full English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(c: Column | str) -> Column:
    """Parse a logged datetime into ``timestamp_ntz``; NULL unless valid.

    The text must match :data:`DATETIME_PATTERN` exactly and name a real
    calendar moment (no 30 February, no hour 24). The cast does the calendar
    check; the pattern stops the cast from accepting other layouts such as a
    bare date, an ISO ``T`` or surrounding spaces.
    """
    c = _col(c)
    return F.when(c.rlike(DATETIME_PATTERN), c.try_cast("timestamp_ntz"))


def month_name_of(number: Column | str) -> Column:
    """Full English name of a month number 1..12; NULL otherwise."""
    n = _col(number)
    return F.when(n.between(1, 12), F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), n))


def month_name(ts: Column | str) -> Column:
    """Full English month name of a timestamp (NULL stays NULL).

    Taken from the month number rather than by formatting, which is cheaper
    and never depends on the session time zone.
    """
    return month_name_of(F.month(_col(ts)))


def month_number(ts: Column | str) -> Column:
    """Month of a timestamp, 1 to 12 (NULL stays NULL)."""
    return F.month(_col(ts))


def to_number(c: Column | str) -> Column:
    """Lenient number: trim spaces, then a decimal number gives its double.

    Anything that is not a decimal number (``'abs'``, ``''``, ``'8O'``,
    ``'twenty'``) gives NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_int(c: Column | str) -> Column:
    """Lenient integer: :func:`to_number` truncated toward zero.

    ``'59.9'`` is 59, ``' 72'`` is 72, ``'1e2'`` is 100, ``'2007.0'`` is
    2007; values outside the int range give NULL.
    """
    return to_number(c).try_cast("int")


def strict_int(c: Column | str) -> Column:
    """Strict integer: optional sign and digits only, no spaces or point.

    ``' 2008'`` and ``'2007.0'`` give NULL, as does an overflowing value.
    """
    c = _col(c)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def text_before_colon(c: Column | str) -> Column:
    """The text before the first colon, or the whole text when it has none."""
    return F.substring_index(_col(c), ":", 1)


def has_non_space(c: Column | str) -> Column:
    """True when the text holds a character other than the space."""
    return _col(c).rlike("[^ ]")
