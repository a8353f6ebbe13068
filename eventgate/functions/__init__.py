"""Column expressions shared by the operators.  All are built-in Spark expressions (JVM side)."""

from eventgate.functions.columns import (
    epoch_ms, half_up_tenths, int_div, is_blank, lenient_instant, share_tenths, strict_instant,
    utf16_length,
)

__all__ = ["epoch_ms", "half_up_tenths", "int_div", "is_blank", "lenient_instant", "share_tenths",
           "strict_instant", "utf16_length"]
