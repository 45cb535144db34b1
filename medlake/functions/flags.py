"""Status flags of terminology rows.

``active`` means the row is not suppressed (suppress = 'N'); ``prescribable``
means the row belongs to the prescribable subset (cvf = '4096').  Both are
false, never null, when the field is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def active_flag(suppress="suppress") -> Column:
    c = F.col(suppress) if isinstance(suppress, str) else suppress
    return F.coalesce(c == "N", F.lit(False))


def prescribable_flag(cvf="cvf") -> Column:
    c = F.col(cvf) if isinstance(cvf, str) else cvf
    return F.coalesce(c == "4096", F.lit(False))
