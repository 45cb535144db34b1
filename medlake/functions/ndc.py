"""National Drug Code (package code) expressions.

A package code is written labeler-product-package.  Directories write it with
dashes in one of the layouts 4-4-2, 5-3-2 or 5-4-1 (ten digits); the price
survey and the terminology use the 11-digit form, which pads the three groups
to 5-4-2.  Every expression here decides on the whole string: nothing is
trimmed, and only ASCII digits and hyphens count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written layouts recognised by ndc_format, with the regular expression that
# matches the whole string.  ``\z`` anchors at the very end, so a final
# newline does not match.
NDC_LAYOUTS = [
    ("10 Digit", r"^[0-9]{10}\z"),
    ("11 Digit", r"^[0-9]{11}\z"),
    ("4-4-2", r"^[0-9]{4}-[0-9]{4}-[0-9]{2}\z"),
    ("5-3-2", r"^[0-9]{5}-[0-9]{3}-[0-9]{2}\z"),
    ("5-4-1", r"^[0-9]{5}-[0-9]{4}-[0-9]{1}\z"),
    ("5-4-2", r"^[0-9]{5}-[0-9]{4}-[0-9]{2}\z"),
    ("5-5", r"^[0-9]{5}-[0-9]{5}\z"),
    ("4-6", r"^[0-9]{4}-[0-9]{6}\z"),
]

# Dashed layouts that convert unambiguously to the 11-digit form.
_DASHED_CONVERTIBLE = r"^([0-9]{4}-[0-9]{4}-[0-9]{2}|[0-9]{5}-[0-9]{3}-[0-9]{2}|[0-9]{5}-[0-9]{4}-[0-9]{1,2})\z"
_ELEVEN = r"^[0-9]{11}\z"

# Target layouts of ndc_in_format: (name, digit slices of the 11-digit form,
# digit position that must be '0' for the layout to hold the code).
NDC_TARGETS = [
    ("11 Digit", None, None),
    ("5-4-2", ((1, 5), (6, 4), (10, 2)), None),
    ("4-4-2", ((2, 4), (6, 4), (10, 2)), 1),
    ("5-3-2", ((1, 5), (7, 3), (10, 2)), 6),
    ("5-4-1", ((1, 5), (6, 4), (11, 1)), 10),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ndc_format(ndc) -> Column:
    """Name of the written layout of a package code, or 'Unknown'."""
    c = _col(ndc)
    expr = F.lit("Unknown")
    for name, pattern in reversed(NDC_LAYOUTS):
        expr = F.when(c.rlike(pattern), F.lit(name)).otherwise(expr)
    return expr


def ndc_to_11(ndc) -> Column:
    """11-digit form of a package code; null when ambiguous or invalid.

    Eleven bare digits pass unchanged; the dashed layouts 4-4-2, 5-3-2, 5-4-1
    and 5-4-2 are left-padded group by group to 5, 4 and 2 digits.  Ten bare
    digits are ambiguous and give null, as does anything with blanks.
    """
    c = _col(ndc)
    padded = F.concat(
        F.lpad(F.split_part(c, F.lit("-"), F.lit(1)), 5, "0"),
        F.lpad(F.split_part(c, F.lit("-"), F.lit(2)), 4, "0"),
        F.lpad(F.split_part(c, F.lit("-"), F.lit(3)), 2, "0"),
    )
    return F.when(c.rlike(_ELEVEN), c).when(c.rlike(_DASHED_CONVERTIBLE), padded)


def ndc_in_format(ndc11, target: str) -> Column:
    """Write an 11-digit code in one of the layouts of NDC_TARGETS.

    Null when the layout cannot hold the code (the digit it drops is not 0).
    """
    c = _col(ndc11)
    for name, slices, zero_at in NDC_TARGETS:
        if name != target:
            continue
        if slices is None:
            return c
        text = F.concat_ws("-", *[F.substring(c, start, length) for start, length in slices])
        if zero_at is None:
            return text
        return F.when(F.substring(c, zero_at, 1) == "0", text)
    raise ValueError(f"unknown package code layout: {target}")


def ndc10_of(ndc) -> Column:
    """The code with dashes removed when that leaves exactly ten digits, else null."""
    bare = F.regexp_replace(_col(ndc), "-", "")
    return F.when(bare.rlike(r"^[0-9]{10}\z"), bare)


def _gtin_check_digit(body: Column) -> Column:
    """GS1 check digit of a 13-digit body: weights 3,1,3,1... from the left."""
    weighted = F.aggregate(
        F.sequence(F.lit(0), F.lit(12)),
        F.lit(0),
        lambda acc, i: acc
        + F.substring(body, i + 1, 1).cast("int") * F.when(i % 2 == 0, F.lit(3)).otherwise(F.lit(1)),
    )
    return ((F.lit(10) - weighted % 10) % 10).cast("string")


def gtin14_of(ndc10) -> Column:
    """GTIN-14 of a ten-digit package code: '003' + code + check digit."""
    body = F.concat(F.lit("003"), _col(ndc10))
    return F.when(_col(ndc10).isNotNull(), F.concat(body, _gtin_check_digit(body)))


def gtin12_of(ndc10) -> Column:
    """GTIN-12 (UPC-A) of a ten-digit package code: '3' + code + check digit."""
    body = F.concat(F.lit("003"), _col(ndc10))
    return F.when(_col(ndc10).isNotNull(), F.concat(F.lit("3"), _col(ndc10), _gtin_check_digit(body)))


def gs1_company_prefix_of(ndc, ndc10) -> Column:
    """GS1 company prefix: '03' + the labeler group of the written code."""
    return F.when(_col(ndc10).isNotNull(), F.concat(F.lit("03"), F.split_part(_col(ndc), F.lit("-"), F.lit(1))))
