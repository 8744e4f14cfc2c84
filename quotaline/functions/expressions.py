"""Column expressions shared by every report.

All arithmetic that the reports round is done exactly on integers held in
``decimal(38,0)``, so that a percentage such as 2/64 = 3.125% rounds half away
from zero to 3.13 and never suffers from binary floating point or from the
six-place rounding of Spark's decimal division.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

# Record statuses that remove a line from every report.
EXCLUDED_STATUSES = ("Test", "Deleted")
WON = "Closed Won"
LOST = "Closed Lost"

# Values are scaled by 10**UNIT_SCALE before dividing: money has two decimals
# and commission amounts six, so six places keep every input whole.
UNIT_SCALE = 6

# Leading or trailing Unicode white space: tabs, no-break spaces and the rest.
EDGE_SPACE = r"^(?U)\s+|(?U)\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_units(c: str | Column, scale: int = UNIT_SCALE) -> Column:
    """The value times 10**scale as an exact ``decimal(38,0)``."""
    return (col_of(c).cast(f"decimal(38,{scale})") * F.lit(10 ** scale)).cast("decimal(38,0)")


def _doubled(n: Column, d: Column, factor: int) -> tuple[Column, Column, Column]:
    """Numerator, denominator and sign whose truncated quotient is round(n * factor / d)."""
    big = "decimal(38,0)"
    d_safe = F.when(d != 0, d)
    num = (F.lit(2).cast(big) * F.abs(n) * F.lit(factor).cast(big) + F.abs(d_safe)).cast(big)
    den = (F.lit(2).cast(big) * F.abs(d_safe)).cast(big)
    return num, den, F.signum(n).cast("int") * F.signum(d_safe).cast("int")


def rounded_quotient(n: Column, d: Column, factor: int) -> Column:
    """round(n * factor / d), half away from zero, as a long; n and d whole.

    Null when d is 0 or null.
    """
    num, den, sign = _doubled(n, d, factor)
    return sign.cast("long") * F.call_function("div", num, den)


def wide_quotient(n: Column, d: Column, factor: int) -> Column:
    """As :func:`rounded_quotient`, but ``decimal(38,0)``, for results beyond 64 bits."""
    num, den, sign = _doubled(n, d, factor)
    return (sign.cast("decimal(38,0)") * ((num - num % den) / den).cast("decimal(38,0)")).cast("decimal(38,0)")


def pct(n: str | Column, d: str | Column, scale: int = 2) -> Column:
    """n / d x 100, exact, rounded half away from zero to ``scale`` decimals.

    Null when d is 0 or null. Inputs may be integers or decimals with up to six
    places; the result is a double.
    """
    q = rounded_quotient(whole_units(n), whole_units(d), 10 ** (scale + 2))
    return q.cast("double") / F.lit(float(10 ** scale))


def exact_mean(total: str | Column, count: str | Column, scale: int) -> Column:
    """total / count rounded half away from zero to ``scale`` decimals, as a double."""
    q = rounded_quotient(whole_units(total), whole_units(count), 10 ** scale)
    return q.cast("double") / F.lit(float(10 ** scale))


def exact_mean_decimal(total: str | Column, count: str | Column, scale: int,
                       out_type: str) -> Column:
    """total / count rounded half away from zero, returned as a decimal."""
    q = rounded_quotient(whole_units(total), whole_units(count), 10 ** scale)
    unit = F.lit(10 ** -scale).cast(f"decimal({scale + 1},{scale})") if scale else F.lit(1)
    return (q.cast("decimal(38,0)") * unit).cast(out_type)


def ratio_units(n: str | Column, d: str | Column, factor: int) -> Column:
    """round(n * factor / d) as an exact whole number, for averaging ratios."""
    return wide_quotient(whole_units(n), whole_units(d), factor)


def money(c: str | Column, out_type: str = "decimal(38,2)") -> Column:
    """Round to cents, half away from zero (exact on decimals)."""
    return F.round(col_of(c), 2).cast(out_type)


def clean_text(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space; empty becomes null."""
    stripped = F.regexp_replace(col_of(c), EDGE_SPACE, "")
    return F.when(stripped != "", stripped)


def trim_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Apply :func:`clean_text` to each named column in place."""
    return df.withColumns({c: clean_text(c) for c in cols})


def fill_zero(df: DataFrame, ints: Sequence[str] = (), decimals: Sequence[str] = ()) -> DataFrame:
    """Null counts become 0 and null amounts 0.00, types unchanged."""
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in ints}
    fills.update({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in decimals})
    return df.withColumns(fills)


def kept_status(c: str | Column = "record_status") -> Column:
    """True unless the status is exactly one of the excluded ones; null stays.

    Written as ``IS NULL OR NOT IN`` so the predicate reaches the Parquet scan.
    """
    c = col_of(c)
    return c.isNull() | ~c.isin(*EXCLUDED_STATUSES)


def distinct_lines(df: DataFrame) -> DataFrame:
    """Rows that are verbatim distinct (all columns, nulls equal).

    Feeds repeat few lines, so a map-side partial dedup saves almost nothing;
    hash-partitioning on the whole line first lets the one shuffle do the work
    and the dedup run on every core after it, with no second exchange.
    """
    return df.repartition(*df.columns).dropDuplicates()


def hash_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace long free-text columns by their SHA-256 digest (null stays null).

    For line-level grouping that never outputs the text: equal texts keep equal
    digests, and only the digest crosses the shuffle.
    """
    return df.withColumns({c: F.sha2(F.col(c), 256) for c in cols if c in df.columns})


def line_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct lines with their number of occurrences (one shuffle on the line)."""
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def line_digest(schema: StructType) -> Column:
    """SHA-256 of a whole line of ``schema``; two lines agree only if every column does.

    The text form is JSON, which cuts instants to milliseconds, so those count as whole microseconds.
    """
    return F.sha2(F.to_json(F.struct(*[
        F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in schema.fields])), 256)


def is_open(status: str | Column = "booking_status") -> Column:
    """Open deals: any non-null status other than won or lost."""
    s = col_of(status)
    return s.isNotNull() & ~s.isin(WON, LOST)


def band(value: Column, cuts: Sequence[tuple[float, str]], default: str,
         inclusive: bool = True) -> Column:
    """First-match band: ``value >= cut`` (or ``>`` when not inclusive)."""
    expr = None
    for cut, label in cuts:
        test = value >= F.lit(cut) if inclusive else value > F.lit(cut)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def utc_midnight(day: str | Column) -> Column:
    """The instant at 00:00 UTC of a date, whatever the session time zone."""
    d = col_of(day)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def utc_date(instant: str | Column) -> Column:
    """The calendar date in UTC of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col_of(instant), F.current_timezone()))


def utc_instant(wall_clock: Column) -> Column:
    """Read a timestamp parsed from UTC wall-clock text as that UTC instant.

    Parsing follows the session time zone; shifting by it makes the text mean
    UTC, and is a no-op when the session already runs in UTC.
    """
    return F.from_utc_timestamp(wall_clock, F.current_timezone())


def utc_literal(value: datetime | str) -> Column:
    """A timestamp literal; naive values and ISO text without an offset mean UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def as_date(d: date | str) -> Column:
    return F.lit(d if isinstance(d, date) else date.fromisoformat(d)).cast("date")


def year_bounds(as_of: date) -> tuple[date, date]:
    """Half-open [Jan 1, next Jan 1) of as_of's year: a range the scan can prune."""
    return date(as_of.year, 1, 1), date(as_of.year + 1, 1, 1)


def quarter_bounds(as_of: date, offset: int = 0) -> tuple[date, date]:
    """Half-open range of the calendar quarter ``offset`` quarters from as_of's."""
    index = as_of.year * 4 + (as_of.month - 1) // 3 + offset
    start = date(index // 4, (index % 4) * 3 + 1, 1)
    nxt = index + 1
    return start, date(nxt // 4, (nxt % 4) * 3 + 1, 1)


def between_dates(c: str | Column, start: date, end_exclusive: date) -> Column:
    c = col_of(c)
    return (c >= as_date(start)) & (c < as_date(end_exclusive))


def to_date_param(d: date | str) -> date:
    return d if isinstance(d, date) else date.fromisoformat(str(d))


def shape(df: DataFrame, spec: str) -> DataFrame:
    """Select and cast to ``"name type, name type, ..."`` in that order."""
    cols = []
    for part in _split_spec(spec):
        name, typ = part.split(None, 1)
        cols.append(F.col(name).cast(typ).alias(name))
    return df.select(*cols)


def _split_spec(spec: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in spec:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    return parts
