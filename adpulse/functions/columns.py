"""Column expressions shared by the reports.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never round-trips through a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placements that count as offerwall traffic in the device funnel reports.
OFFERWALL_SOURCES = (
    "offerwall",
    "offerwall_from_message",
    "offerwall_interstitial",
    "offerwall_pubinitiated",
)

# Placements whose views count as impressions in the yield reports.
IMPRESSION_SOURCES = ("offerwall", "tj_games")

# Featured placements, counted as impressions only when the featured offer was rendered.
FEATURED_SOURCES = ("direct_play", "featured")
FEATURED_PATH = "[featured_offer_rendered]"

# Case-insensitive LIKE pattern of a managed currency's callback URL; each
# underscore matches any one character.
MANAGED_CURRENCY_PATTERN = "%TAP_POINTS_CURRENCY%"

# Experiment labels (lower-cased, matched against the whole label) that mark
# new and old users; the dots match any character.
NEW_USER_LABEL = ".*offerwall.new"
OLD_USER_LABEL = ".*offerwall.old"

# A persona id is a maximal run of ASCII digits inside a persona list text.
PERSONA_ID_PATTERN = "[0-9]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c: str | Column, regex: str) -> Column:
    """True when the whole string matches the Java regex (Spark's rlike only searches)."""
    return col(c).rlike(r"\A(?:" + regex + r")\z")


def user_type(label: str | Column) -> Column:
    """'new', 'old' or 'unknown' from an experiment label; a null label is unknown."""
    lowered = F.lower(col(label))
    return (
        F.when(full_match(lowered, NEW_USER_LABEL), F.lit("new"))
        .when(full_match(lowered, OLD_USER_LABEL), F.lit("old"))
        .otherwise(F.lit("unknown"))
    )


def persona_ids(text: str | Column) -> Column:
    """The digit runs of a persona list text, in order; null for a null text."""
    return F.regexp_extract_all(col(text), F.lit(PERSONA_ID_PATTERN), 0)


def persona_match(offer_personas: str | Column, device_personas: str | Column) -> Column:
    """True when the two persona lists share an id; false when either is null or empty."""
    overlap = F.arrays_overlap(persona_ids(offer_personas), persona_ids(device_personas))
    return F.coalesce(overlap, F.lit(False))


def currency_type(callback_url: str | Column) -> Column:
    """'Managed' for managed-currency callback URLs, else (null included) 'Non-managed'."""
    return (
        F.when(col(callback_url).ilike(MANAGED_CURRENCY_PATTERN), F.lit("Managed"))
        .otherwise(F.lit("Non-managed"))
    )


def is_managed(callback_url: str | Column) -> Column:
    """The bare managed-currency test; null for a null URL."""
    return col(callback_url).ilike(MANAGED_CURRENCY_PATTERN)


def present(c: str | Column) -> Column:
    """Neither null nor the empty string."""
    return col(c).isNotNull() & (col(c) != F.lit(""))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Quotient as double; null when the denominator is zero or null."""
    return F.try_divide(col(numerator).cast("double"), col(denominator))


def spend(amount_sum: str | Column) -> Column:
    """Advertiser spend in currency units from summed cents (charges are negative)."""
    return (-col(amount_sum)) / F.lit(100)


def rounded_share(distinct: str, rows: str) -> Column:
    """distinct / rows rounded to two places with halves rounded up, in exact integer steps."""
    return F.expr(f"(({distinct} * 200 + {rows}) div ({rows} * 2)) / 100")


def utc_date(ts: str | Column, ts_type: str = "timestamp_ntz") -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    c = col(ts)
    if ts_type == "timestamp_ntz":
        return c.cast("date")
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_date_of(df, ts: str) -> Column:
    """utc_date for a column of df, whichever timestamp flavour it has."""
    return utc_date(ts, df.schema[ts].dataType.typeName())


def utc_instant(ts: str | Column, ts_type: str = "timestamp_ntz") -> Column:
    """A zone-less timestamp read as UTC wall-clock time, as an instant (TIMESTAMP).

    Built from date and time-of-day parts so that no session time zone enters.
    Stream watermarks need an instant; the logs store zone-less times.
    """
    c = col(ts)
    if ts_type != "timestamp_ntz":
        return c
    micros = (
        F.unix_date(c.cast("date")).cast("long") * F.lit(86_400_000_000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    )
    return F.timestamp_micros(micros)


def utc_instant_of(df, ts: str) -> Column:
    return utc_instant(ts, df.schema[ts].dataType.typeName())
