"""IPv4 addresses and URL hosts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
IPV4 = rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}\z"
IPV4_MAX = 4294967295

# Host of an absolute URL: a scheme (a letter, then letters, digits, '+', '.',
# '-'), '://', optional user info ending in '@' (never given back, so a URL with
# user info alone has no host), then either a bracketed IPv6
# literal or the text up to the first '/', '?', '#' or ':'.
URL_HOST = (r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?+"
            r"(\[[^\]]*\]|[^\[/?#:][^/?#:]*)")


def ipv4_number(text: Column) -> Column:
    """Numeric form of a dotted-quad IPv4 address, null when invalid.

    Four decimal octets of one to three digits, each 0..255; anything else
    (IPv6, '-', three octets, an octet of 256) is invalid.  Filters repeat this expression,
    so one match checks the address and one split reads it.
    """
    number = F.aggregate(F.split(text, r"\."), F.lit(0).cast("bigint"),
                         lambda so_far, octet: so_far * 256 + octet.try_cast("bigint"))
    return F.when(text.rlike(IPV4), number)


def url_host(url: Column) -> Column:
    """Host of an absolute URL, case kept, port removed; null when it has none."""
    host = F.regexp_extract(url, URL_HOST, 1)
    return F.when(host != "", host)
