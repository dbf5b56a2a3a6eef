"""Column functions for trimming, counting and decoding request text."""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reqsift.functions import kernels

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder values that gateways and data cleaning tools log for a header that was not sent.
MISSING_HEADER_MARKERS = ("", "none", "MISSING")


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only Unicode whitespace."""
    return ~or_empty(text).rlike(r"(?U)\S")


def is_missing_header(header: Column | str) -> Column:
    """Return whether a header is null or one of ``MISSING_HEADER_MARKERS``."""
    return or_empty(header).isin(*MISSING_HEADER_MARKERS)


def count_characters(text: Column | str, characters: str) -> Column:
    """Count the occurrences of the given ASCII ``characters`` in the text."""
    if len(characters) == 1:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(characters)))
    return F.regexp_count(text, F.lit(f"[{re.escape(characters)}]"))


def has_percent_escape(text: Column) -> Column:
    """Return whether the text contains a percent sign followed by two hex digits."""
    return text.contains("%") & text.rlike("%[0-9a-fA-F]{2}")


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes once, as UTF-8, without failing on invalid input.

    Plus signs and malformed escapes are preserved. Each maximal invalid sequence becomes U+FFFD.
    """
    escaped = F.regexp_replace(text, "%(?![0-9a-fA-F]{2})", "%25")
    escaped = F.replace(escaped, F.lit("+"), F.lit("%2B"))
    # Java treats an encoded surrogate as one invalid sequence, whereas Unicode counts each byte.
    escaped = F.regexp_replace(escaped, "%[eE][dD](?=%[abAB])", "%FF")
    return F.when(text.contains("%"), F.url_decode(escaped)).otherwise(text)


def entropy(text: Column | str) -> Column:
    """Compute the base-2 Shannon entropy of the code points to 4 decimals; 0 for null or empty.

    Runs on Arrow batches, because Spark's array lambdas are interpreted and rescan the text
    once for every distinct character.
    """

    @F.arrow_udf("double")
    def entropy_udf(texts: pa.Array) -> pa.Array:
        return pa.array(kernels.entropy(texts).round(4))

    return entropy_udf(text)


def compact_key(text: Column) -> Column:
    """Build a shuffle key of at most 64 bytes: the text itself if short, otherwise its SHA-256."""
    return F.when(F.octet_length(text) < 64, text).otherwise(F.sha2(text, 256))
