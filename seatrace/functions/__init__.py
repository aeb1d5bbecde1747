"""Column-expression builders used by the operators."""

from seatrace.functions.dates import normalize_dates, path_date, text_date
from seatrace.functions.nmea import sentence_columns, xor_checksum
from seatrace.functions.sixbit import bits, char_value, signed_bits, text_bits, with_char_values

__all__ = [
    "bits", "char_value", "normalize_dates", "path_date", "sentence_columns",
    "signed_bits", "text_bits", "text_date", "with_char_values", "xor_checksum",
]
