"""Column expressions shared by the operators.  All run inside the JVM."""

from medlake.functions.ndc import (
    ndc_format,
    ndc_to_11,
    ndc_in_format,
    ndc10_of,
    gtin14_of,
    gtin12_of,
    gs1_company_prefix_of,
)
from medlake.functions.flags import active_flag, prescribable_flag
