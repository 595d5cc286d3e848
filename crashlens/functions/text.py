"""Identifiers, titles, times and addresses rendered for reports and messages."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Report-id suffix per deployment environment (0 dev, 1 pre-release, 2 production).
ENV_SUFFIX = {0: "_dev", 1: "_pre", 2: ""}
BRANCH_SUFFIX = "_branch"
PRODUCTION_ENV = 2

CARD_TITLE_PREFIX = "Crash analysis report VIN-"
UPDATE_MARK = "[update] "
LOCAL_OFFSET_MS = 8 * 3600 * 1000
LOCAL_OFFSET_TEXT = "+08:00"


def report_id(warning_id: Column, env: Column) -> Column:
    """Warning id with the environment's suffix; unknown or missing environments are branches."""
    suffix = F.when(env == 0, ENV_SUFFIX[0]).when(env == 1, ENV_SUFFIX[1]).when(env == 2, ENV_SUFFIX[2]).otherwise(BRANCH_SUFFIX)
    return F.concat(warning_id, suffix)


def vin_tail(vin: Column, n: int = 6) -> Column:
    """Last ``n`` characters of the VIN exactly as given."""
    return F.when(F.length(vin) <= n, vin).otherwise(F.substring(vin, -n, n))


def card_title(vin: Column, env: Column) -> Column:
    """Notification title; outside production it is marked as an update."""
    title = F.concat(F.lit(CARD_TITLE_PREFIX), vin_tail(vin))
    return F.when(env == PRODUCTION_ENV, title).otherwise(F.concat(F.lit(UPDATE_MARK), title))


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def iso_time_utc8(epoch_ms: Column) -> Column:
    """Epoch milliseconds as ISO-8601 text in UTC+8, independent of the session time zone.

    Six fraction digits are written unless the time is a whole second.
    """
    local = epoch_ms + F.lit(LOCAL_OFFSET_MS)
    day = F.floor(local / F.lit(86_400_000)).cast("int")
    tod = F.pmod(local, F.lit(86_400_000))
    date = F.date_add(F.lit("1970-01-01").cast("date"), day).cast("string")
    hh = (tod / 3_600_000).cast("long")
    mm = F.pmod((tod / 60_000).cast("long"), F.lit(60))
    ss = F.pmod((tod / 1000).cast("long"), F.lit(60))
    ms = F.pmod(tod, F.lit(1000))
    frac = F.when(ms == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad((ms * 1000).cast("string"), 6, "0")))
    return F.when(
        epoch_ms.isNotNull(),
        F.concat(date, F.lit("T"), _two(hh), F.lit(":"), _two(mm), F.lit(":"), _two(ss), frac, F.lit(LOCAL_OFFSET_TEXT)),
    )


# Hyphenated address: optional province ending in 省, a city part ending in 市, then the rest.
CITY_PATTERN = r"^(.+?省)?(.+市)-(.+)"
CITY_DISTRICT_SUFFIX = "市区"


def location_city(location: Column) -> Column:
    """City of a hyphenated address, for weather lookups.

    With a province, the second group is the city unless the rest of the
    address ends in a city-district suffix; without one, the rest of the
    address after the city is used; unmatched text is returned as is.
    """
    province = F.regexp_extract(location, CITY_PATTERN, 1)
    city = F.regexp_extract(location, CITY_PATTERN, 2)
    rest = F.regexp_extract(location, CITY_PATTERN, 3)
    matched = location.rlike(CITY_PATTERN)
    return (
        F.when(~matched, location)
        .when((province != "") & ~rest.endswith(CITY_DISTRICT_SUFFIX), city)
        .otherwise(rest)
    )
