"""NMEA 0183 sentence expressions: locating the sentence and its checksum.

A sentence starts at ``!`` or ``$`` and ends with ``*`` and two hex digits.
The checksum is the XOR of the UTF-8 bytes strictly between the start character
and the ``*``.  Spark has no such function, and a fold over single characters
took most of the time of a decode.  But it has CRC-32, which is linear: the XOR of
the CRCs of an even number of blocks depends only on the XOR of the blocks.
With four bytes a block it determines that XOR, and thus the checksum.
"""

from __future__ import annotations

import zlib
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Leading bytes whose checksum comes from CRCs; few sentences are longer.
BLOCK_BYTES, BLOCKS = 4, 24


def _parity_masks() -> list[int]:
    """For each bit of the checksum, the bits of the blocks' joint CRC whose parity it is."""
    zero = zlib.crc32(bytes(BLOCK_BYTES))
    # What each bit of a block changes in the CRC and in the checksum, then solved for the bits of the CRC.
    rows = [(zlib.crc32((1 << k).to_bytes(BLOCK_BYTES, "little")) ^ zero, 1 << k % 8) for k in range(32)]
    for bit in range(32):
        pivot = next(r for r in range(bit, 32) if rows[r][0] >> bit & 1)
        rows[bit], rows[pivot] = rows[pivot], rows[bit]
        crc, changed = rows[bit]
        rows = [(c ^ crc, x ^ changed) if r != bit and c >> bit & 1 else (c, x) for r, (c, x) in enumerate(rows)]
    return [sum((changed >> j & 1) << bit for bit, (_, changed) in enumerate(rows)) for j in range(8)]


PARITY_MASKS = _parity_masks()


def xor_checksum(text: Column) -> Column:
    """XOR of the UTF-8 bytes of ``text`` as an integer 0..255."""
    data, size = F.encode(text, "UTF-8"), BLOCK_BYTES * BLOCKS
    padded = F.rpad(data, F.lit(size), F.lit(b"\0"))
    blocks = [F.crc32(F.substr(padded, F.lit(at), F.lit(BLOCK_BYTES))) for at in range(1, size, BLOCK_BYTES)]
    joint = reduce(Column.bitwiseXOR, blocks)
    parities = [F.shiftleft(F.bit_count(joint.bitwiseAND(mask)).bitwiseAND(1), j) for j, mask in enumerate(PARITY_MASKS)]
    rest = F.decode(F.substr(data, F.lit(size + 1)), "ISO-8859-1")  # one character per byte
    folded = F.aggregate(F.split(rest, ""), F.lit(0), lambda acc, ch: acc.bitwiseXOR(F.ascii(ch)))
    return reduce(Column.bitwiseOR, parities).bitwiseXOR(F.when(F.length(data) > size, folded).otherwise(0))


def sentence_columns(value: Column) -> dict[str, Column]:
    """Expressions that locate the sentence in a log line.

    Returns ``start`` (1-based offset of the first ``!``/``$``, 0 if none),
    ``rest`` (the line from the start), ``star`` (offset of the first ``*`` in
    ``rest``, 0 if none), ``body`` (text strictly between start and ``*`` or the
    end) and ``hex`` (the two characters after the ``*``).
    """
    start = F.instr(F.replace(value, F.lit("$"), F.lit("!")), "!")
    rest = F.substr(value, start)
    star = F.instr(rest, "*")
    body = F.when(star > 0, F.substr(rest, F.lit(2), star - 2)).otherwise(F.substr(rest, F.lit(2)))
    hexd = F.substr(rest, star + 1, F.lit(2))
    return {"start": start, "rest": rest, "star": star, "body": body, "hex": hexd}
