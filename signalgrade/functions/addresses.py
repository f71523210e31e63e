"""Coarse, non-identifying area labels from address JSON.

Only the neighbourhood (second comma-separated part of ``address``) and the city or
pincode ever leave these functions; house numbers, names and landmarks are dropped.
The JSON is parsed once into a VARIANT; malformed text, duplicate keys or single quotes
give NULL parts instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AREA_SEPARATOR = " · "   # joins the parts of an area label


def parse_address(text: Column) -> Column:
    """Address JSON text as a VARIANT, NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def address_field(parsed: Column, key: str) -> Column:
    """Key ``key`` of a parsed address as text (numbers become their digits)."""
    return F.try_variant_get(parsed, f"$.{key}", "string")


def _blank_to_null(c: Column) -> Column:
    trimmed = F.trim(c)
    return F.when(trimmed != "", trimmed)


def locality(parsed: Column) -> Column:
    """Trimmed second comma-separated part of key ``address``; NULL if blank or missing."""
    return _blank_to_null(F.split_part(address_field(parsed, "address"), F.lit(","), F.lit(2)))


def place(parsed: Column) -> Column:
    """Trimmed non-blank city, else the raw (untrimmed) pincode."""
    return F.coalesce(_blank_to_null(address_field(parsed, "city")), address_field(parsed, "pincode"))


def pincode(parsed: Column) -> Column:
    """Key ``pincode`` as text, untrimmed, '' kept."""
    return address_field(parsed, "pincode")


def area_label(*parts: Column) -> Column:
    """Non-NULL parts joined by the separator; '' when there are none."""
    return F.concat_ws(AREA_SEPARATOR, *parts)
