"""Column expressions for row-level payment features."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    floor,
    lit,
    log1p,
    lower,
    pmod,
    rint,
    upper,
    when,
)

from riskframe.functions import sqltext
from riskframe.schema import MISSING_TEXT

# Email domains that belong to one provider; ".example" replaces ".com" in anonymised data.
MICROSOFT_DOMAINS = tuple(
    name + suffix
    for name in ("outlook", "hotmail", "live", "msn")
    for suffix in (".com", ".example")
)

# Upper-case substrings that identify a device's OS or brand. The first matching entry wins.
OS_MARKERS = {
    "android": ("ANDROID", "BUILD/", "LRX", "MMB", "NRD", "KOT", "LMY", "JZO", "KTU"),
    "ios": ("IOS", "IPHONE", "IPAD"),
    "windows": ("WINDOWS", "WOW64"),
    "macos": ("MACOS", "MAC OS"),
    "linux": ("LINUX",),
}
BRAND_MARKERS = {
    "samsung": ("SAMSUNG", "SM-"),
    "lg": ("LG",),
    "huawei": ("HUAWEI", "HONOR"),
    "apple": ("APPLE", "IPHONE", "IPAD"),
    "xiaomi": ("XIAOMI", "MI "),
    "motorola": ("MOTO",),
    "google": ("GOOGLE", "PIXEL", "NEXUS"),
    "htc": ("HTC",),
    "lenovo": ("LENOVO",),
    "sony": ("SONY", "XPERIA"),
    "nokia": ("NOKIA",),
    "oneplus": ("ONEPLUS",),
}

# Regexes for the coarser OS families used in reports, matched in order and ignoring ASCII case.
OS_FAMILY_PATTERNS = {
    "Windows/IE": "windows|trident|rv:",
    "iOS": "ios device|iphone|ipad",
    "MacOS": "macos|mac os",
    "Android": "android|build/|sm-|samsung|redmi|lenovo|lg-|xt[0-9]",
}

MATCH_CATEGORIES = ("M0", "M1", "M2")

# (Seconds per step, number of steps) for each cycle. Timestamps are relative, so cycles are not calendar-aligned.
TIME_CYCLES = {
    "hour_of_day": (3600, 24),
    "day_of_week": (86400, 7),
    "day_of_month": (86400, 30),
}

# The characters with Unicode's White_Space property. Spark's built-in trim removes only the ASCII space.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def any_not_null(columns: Sequence[str]) -> Column:
    """Return whether at least one of the columns is not null."""
    return expr(
        " OR ".join(f"{sqltext.ident(name)} IS NOT NULL" for name in columns) or "false"
    )


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across the given columns in each row."""
    null_flags = sqltext.array(f"{sqltext.ident(name)} IS NULL" for name in columns)
    return expr(f"size(array_remove({null_flags}, true))")


def normalized_domain(domain: Column) -> Column:
    """Trim and lower-case an email domain, mapping Microsoft's to ``microsoft``. Blank and ``nan`` are unchanged."""
    cleaned = lower(btrim(domain, lit(_WHITE_SPACE)))
    return (
        when(cleaned.isin("", "nan"), domain)
        .when(cleaned.isin(*MICROSOFT_DOMAINS), "microsoft")
        .otherwise(cleaned)
    )


def _first_match(text: Column, patterns: Mapping[str, str], fallback: str) -> Column:
    null_case = when(text.isNull(), MISSING_TEXT)
    cases = reduce(
        lambda acc, name: acc.when(text.rlike(patterns[name]), name),
        patterns,
        null_case,
    )
    return cases.otherwise(fallback)


def _markers_to_patterns(markers: Mapping[str, Sequence[str]]) -> dict[str, str]:
    return {
        name: "|".join(map(re.escape, substrings))
        for name, substrings in markers.items()
    }


def device_os(description: Column) -> Column:
    """Extract the operating system from a free-text device description."""
    return _first_match(upper(description), _markers_to_patterns(OS_MARKERS), "unknown")


def device_brand(description: Column) -> Column:
    """Extract the brand from a free-text device description."""
    return _first_match(
        upper(description), _markers_to_patterns(BRAND_MARKERS), "other"
    )


def os_family(description: Column) -> Column:
    """Return the OS family used to group devices in reports."""
    patterns = {name: f"(?i){pattern}" for name, pattern in OS_FAMILY_PATTERNS.items()}
    return _first_match(description, patterns, "Other")


def match_flag(flag: Column) -> Column:
    """Encode a match flag as 1 for exactly ``T``, 0 for exactly ``F``, and -1 otherwise."""
    return when(flag == "T", 1).when(flag == "F", 0).otherwise(-1).cast("tinyint")


def match_category(value: Column) -> Column:
    """Return the value if it is a known match category, otherwise ``missing``."""
    return when(value.isin(*MATCH_CATEGORIES), value).otherwise(MISSING_TEXT)


def cycle_step(seconds: Column, cycle: str) -> Column:
    """Return a timestamp's zero-based step in one of ``TIME_CYCLES``. The result is never negative."""
    step_seconds, n_steps = TIME_CYCLES[cycle]
    return pmod(floor(seconds / step_seconds), n_steps).cast("int")


def cycle_angle(seconds: Column, cycle: str) -> Column:
    """Return the cycle step in radians for sine/cosine encoding, which makes the last and first steps adjacent."""
    return cycle_step(seconds, cycle) * (2 * math.pi / TIME_CYCLES[cycle][1])


def log_amount(amount: Column) -> Column:
    """Return ``ln(1 + amount)``, or null where it is undefined."""
    return log1p(amount).cast("float")


def is_round_amount(amount: Column) -> Column:
    """Return 1.0 for a whole-number amount, 0.0 otherwise, and null for null input."""
    return (amount == rint(amount)).cast("float")


def float_text(column: str) -> Column:
    """Format a column as the shortest decimal that round-trips as a float, with a fractional part and no exponent.

    Spark's cast already does this between 0.001 and ten million. Outside that range, the shortest
    scientific notation that round-trips is expanded to positional notation.
    """
    value = f"float({sqltext.ident(column)})"
    return expr(
        f"""CASE WHEN {value} = 0 THEN '0.0' WHEN contains(string({value}), 'E') IS NOT true THEN string({value})
        ELSE concat(IF({value} < 0, '-', ''), transform(
            transform(
                filter(
                    transform(sequence(0, 8), n -> format_string(concat('%.', n, 'e'), abs({value}))),
                    text -> float(text) = abs({value})),
                text -> struct(
                    regexp_replace(text, '[.]|e.*', '') AS digits,
                    int(substring_index(text, 'e', -1)) + 1 AS whole)),
            x -> IF(
                x.whole <= 0,
                concat('0.', repeat('0', -x.whole), x.digits),
                concat(rpad(x.digits, x.whole, '0'), '.',
                       IF(length(x.digits) > x.whole, substr(x.digits, x.whole + 1), '0'))))[0]) END"""
    )
