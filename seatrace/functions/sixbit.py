"""Six-bit AIS payload arithmetic as native column expressions.

Each payload character with code ``c`` carries six bits: ``c - 48`` when
``c < 96``, else ``c - 56``, most significant bit first.  A field at bit
``offset`` with ``width`` bits spans only a few characters, so it is assembled
from those characters' values with shifts and masks (at most 42 bits, which
fits a long).  Character values are projected once as columns and fields are
computed from them in the next projection, so nothing is parsed twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payload characters: 0x30-0x57 and 0x60-0x77.
PAYLOAD_PATTERN = r"^[0-W`-w]+$"


#: The payload characters by their value.
ALPHABET = "".join(map(chr, (*range(48, 88), *range(96, 120))))


def char_value(payload: Column, index) -> Column:
    """Six-bit value of the character at 0-based ``index`` (0 past the end).

    The expression reads the character only once, as a report's decode has some twenty of them.
    """
    char = F.substr(payload, F.lit(index + 1) if isinstance(index, int) else index + 1, F.lit(1))
    return F.instr(F.lit(ALPHABET), char) - 1


def with_char_values(df: DataFrame, payload: str, indices, prefix: str = "_v") -> DataFrame:
    """Add columns ``{prefix}{i}`` with the six-bit value of each payload index."""
    idx = range(indices) if isinstance(indices, int) else sorted(set(indices))
    return df.withColumns({f"{prefix}{i}": char_value(F.col(payload), i) for i in idx})


def chars_for(offset: int, width: int) -> list[int]:
    """Payload character indices that a bit field spans."""
    return list(range(offset // 6, (offset + width - 1) // 6 + 1))


def bits(offset: int, width: int, prefix: str = "_v") -> Column:
    """Unsigned value of ``width`` bits at ``offset`` from the char-value columns."""
    first, last = offset // 6, (offset + width - 1) // 6
    terms = [F.shiftleft(F.col(f"{prefix}{i}").cast("long"), 6 * (last - i))
             for i in range(first, last + 1)]
    acc = reduce(lambda a, b: a.bitwiseOR(b), terms)
    return F.shiftright(acc, 6 * (last + 1) - (offset + width)).bitwiseAND((1 << width) - 1)


def signed_bits(offset: int, width: int, prefix: str = "_v") -> Column:
    """Two's complement value of ``width`` bits at ``offset``."""
    v = bits(offset, width, prefix)
    return F.when(v >= (1 << (width - 1)), v - (1 << width)).otherwise(v)


def text_bits(payload: Column, offset: int, n_chars: int) -> Column:
    """Six-bit text of ``n_chars`` characters starting at bit ``offset``.

    Value ``v`` is character ``v + 64`` when ``v < 32``, else ``v``.  Trailing
    ``@`` padding and spaces are removed, so an all-``@`` field is ``''``.
    The characters are produced by one ``transform`` over their positions,
    which keeps the generated code small for long text fields.
    """
    first, shift = offset // 6, offset % 6

    def text_char(k):
        hi = char_value(payload, k + first)
        if shift == 0:
            v = hi
        else:
            lo = char_value(payload, k + first + 1)
            v = F.shiftright(F.shiftleft(hi, 6).bitwiseOR(lo), 6 - shift).bitwiseAND(63)
        return F.chr(v + 64 - 2 * v.bitwiseAND(32))

    chars = F.transform(F.sequence(F.lit(0), F.lit(n_chars - 1)), text_char)
    return F.regexp_replace(F.array_join(chars, ""), r"[@ ]+$", "")
