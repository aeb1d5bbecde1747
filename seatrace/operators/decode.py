"""Decode raw AIS log lines into sentences, fragments, messages and reports.

The stages follow the radio format:

1. ``validate_sentences``  find the NMEA sentence in a line, check its XOR
   checksum (``no_start``, ``illegal_char``, ``no_checksum``, ``bad_checksum``).
2. ``extract_fragments``   split AIS sentences (``VDM``/``VDO``) into typed
   fragment fields (``not_ais``, ``field_count``, ``bad_number``).
3. ``assemble_messages``   join the parts of multi-part messages within a file
   (``incomplete``).
4. ``decode_headers``      message type, repeat indicator and vessel id
   (``bad_payload``).
5. ``decode_positions`` / ``decode_voyages``  the bodies of class A position
   reports (types 1-3, 168 bits) and voyage reports (type 5, 424 bits)
   (``wrong_length``, ``wrong_type``).

A bad line gets a ``reject_reason`` and never fails the job.  Every stage is
built from native expressions, so the whole decode runs inside whole-stage
code generation with no Python.  Single-line messages never shuffle; only
fragments of multi-part messages are windowed, partitioned by sequence id and
block of lines of a file, so not even one huge file makes a large partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatrace.functions.dates import path_date
from seatrace.functions.nmea import sentence_columns, xor_checksum
from seatrace.functions.sixbit import (PAYLOAD_PATTERN, bits, chars_for, signed_bits,
                                       text_bits, with_char_values)

_HEX2 = r"^[0-9A-Fa-f]{2}$"
_UINT = r"^[0-9]+$"
_INT = r"^[+-]?[0-9]+$"

# Lines of one file whose multi-part messages are put together in one task.
BLOCK_LINES = 100_000

FRAGMENT_COLUMNS = ["tag", "total", "part", "seq_id", "channel", "payload", "pad_bits"]


def dated_lines(log: DataFrame) -> DataFrame:
    """Log lines with ``line_date`` taken from the file path's folder date."""
    return log.withColumn("line_date", path_date(F.col("path")))


def _clean(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def keep_accepted(df: DataFrame, reason: str = "reject_reason") -> DataFrame:
    """Keep rows whose checks passed, evaluating the checks once per row.

    Catalyst pushes a filter below the projection that defines its columns by
    substituting their expressions, and a filter does not share repeated
    subexpressions, so filtering on a decoder's reject reason would run the
    decoder several times per row.  The partition id is non-deterministic to
    the optimizer, so a filter that reads it stays above the projection and
    tests the already computed reason.
    """
    return filter_once(df, F.col(reason).isNull())


def filter_once(df: DataFrame, condition: Column) -> DataFrame:
    """``df.filter(condition)`` evaluated on the already projected columns.

    See :func:`keep_accepted`: reading the partition id keeps the filter above
    the projection that defines the columns ``condition`` uses.
    """
    once = df.withColumn("_partition", F.spark_partition_id())
    return once.filter((F.col("_partition") >= 0) & condition).drop("_partition")


def validate_sentences(lines: DataFrame) -> DataFrame:
    """Locate each line's sentence and verify its checksum.

    Adds ``sentence`` (start character through the two checksum digits, null
    when rejected) and ``reject_reason``.  Internal ``_rest`` (the line from
    the start character) is kept for the next stage.
    """
    start = sentence_columns(F.col("value"))["start"]
    df = lines.withColumn("_start", F.coalesce(start, F.lit(0)))
    df = df.withColumn("_rest", F.substr(F.col("value"), F.col("_start")))
    df = df.withColumns({"_star": F.instr(F.col("_rest"), "*")})
    df = df.withColumns({
        "_body": F.when(F.col("_star") > 0, F.substr(F.col("_rest"), F.lit(2), F.col("_star") - 2))
                  .otherwise(F.substr(F.col("_rest"), F.lit(2))),
        "_hex": F.substr(F.col("_rest"), F.col("_star") + 1, F.lit(2)),
    })
    # Read twice below, so Spark keeps it a column of its own: it only shares the repeated parts of
    # an expression that it computes for every row, not of one within a condition.
    df = df.withColumn("_xor", xor_checksum(F.col("_body")))
    digits = [F.substr(F.lit("0123456789ABCDEF"), n + 1, F.lit(1))
              for n in (F.shiftright("_xor", 4), F.col("_xor").bitwiseAND(15))]
    reason = (
        F.when(F.col("_start") == 0, "no_start")
        .when((F.instr(F.col("_body"), "!") > 0) | (F.instr(F.col("_body"), "$") > 0), "illegal_char")
        .when((F.col("_star") == 0) | ~F.col("_hex").rlike(_HEX2), "no_checksum")
        .when(F.concat(*digits) != F.upper("_hex"), "bad_checksum"))
    df = df.withColumn("reject_reason", reason)
    return (df.withColumn("sentence", F.when(F.col("reject_reason").isNull(),
                                             F.substr(F.col("_rest"), F.lit(1), F.col("_star") + 2)))
            .drop("_start", "_star", "_body", "_hex", "_xor"))


def extract_fragments(validated: DataFrame, keep_rejected: bool = False,
                      null_rejected: bool = True) -> DataFrame:
    """Split accepted AIS sentences into typed fragment fields.

    Works on the output of :func:`validate_sentences`.  ``field_count`` splits
    the whole line on ``,`` and ``*`` with trailing empty pieces dropped;
    ``bad_number`` covers total, part and, on the last part, the pad count.
    Fields are null on rejected rows.  By default only lines that passed
    sentence validation are returned; with ``keep_rejected`` every line is
    kept, ``reject_reason`` holds the first failed check of either stage and
    ``stage`` names it (``sentence`` or ``fragment``).  ``null_rejected=False``
    leaves fields computed on rejected rows too, for callers that filter them
    out; the fields then never re-evaluate the checks.
    """
    df = validated if keep_rejected else keep_accepted(validated)
    df = df.withColumnRenamed("reject_reason", "_r1")
    df = df.withColumns({
        "_tag": F.substr(F.col("_rest"), F.lit(4), F.lit(3)),
        "_p": F.split(F.replace(F.rtrim(F.col("value"), F.lit(",*")), F.lit("*"), F.lit(",")), ","),
    })
    piece = {i: F.get(F.col("_p"), i) for i in range(8)}
    total_ok = piece[1].rlike(_UINT) & piece[1].try_cast("int").isNotNull()
    part_ok = piece[2].rlike(_UINT) & piece[2].try_cast("int").isNotNull()
    pad_ok = piece[6].rlike(_UINT) & piece[6].try_cast("int").isNotNull()
    is_last = piece[2].try_cast("int") == piece[1].try_cast("int")
    reason = (
        F.when(F.col("_r1").isNotNull(), None)
        .when(~F.col("_tag").isin("VDM", "VDO"), "not_ais")
        .when(F.size(F.col("_p")) != 8, "field_count")
        .when(~total_ok | ~part_ok | (is_last & ~pad_ok), "bad_number"))
    df = df.withColumn("_r2", reason)
    ok = (F.col("_r1").isNull() & F.col("_r2").isNull()) if null_rejected else F.lit(True)
    seq = F.when(piece[3].rlike(_INT), F.coalesce(piece[3].try_cast("int"), F.lit(0))).otherwise(0)
    fields = {
        "tag": F.when(ok, F.col("_tag")),
        "total": F.when(ok, piece[1].try_cast("int")),
        "part": F.when(ok, piece[2].try_cast("int")),
        "seq_id": F.when(ok, seq),
        "channel": F.when(ok, F.when(piece[4] == "", "A").otherwise(piece[4])),
        "payload": F.when(ok, piece[5]),
        "pad_bits": F.when(ok & piece[6].rlike(_INT), piece[6].try_cast("int")),
        "reject_reason": F.coalesce(F.col("_r1"), F.col("_r2")),
        "stage": F.when(F.col("_r1").isNotNull(), "sentence")
                  .when(F.col("_r2").isNotNull(), "fragment"),
    }
    return df.withColumns(fields).drop("_tag", "_p", "_r1", "_r2")


def fragments(lines: DataFrame, keep_rejected: bool = False,
              null_rejected: bool = True) -> DataFrame:
    """Lines through sentence validation and fragment extraction in one pass."""
    return _clean(extract_fragments(validate_sentences(lines), keep_rejected, null_rejected))


def accepted_fragments(lines: DataFrame) -> DataFrame:
    """Fragments of lines that pass both checks (no reject columns)."""
    frags = fragments(lines, null_rejected=False)
    return keep_accepted(frags).drop("reject_reason", "stage", "sentence")


def assemble_messages(frags: DataFrame, multi: DataFrame | None = None,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Join the parts of multi-part messages; reject broken runs.

    Input: accepted fragments.  A fragment with ``total <= 1`` is a message by
    itself.  Otherwise, within one file in ``line_no`` order and one sequence
    id, a run starts at part 1 and continues with the same total and the next
    part; other sequence ids may interleave.  A run reaching ``part = total``
    is a message; a broken run, or a fragment outside any run, is one
    ``incomplete`` row.  Output columns: ``path, line_no`` (first fragment),
    ``line_date, arrived_at`` (latest of the parts; null if any part has
    none), ``n_parts, payload, channel, pad_bits`` (of the last part),
    ``reject_reason`` and ``lines`` (the parts' ``line_no`` and ``value``).

    ``multi`` may supply the multi-part fragments separately (a cheaply
    pre-filtered subset of the same lines), so that only they are shuffled.
    ``carry`` names extra columns passed through from each message's first
    fragment.
    """
    keep = [c for c in ("line_date", "arrived_at") if c in frags.columns] + list(carry)
    single = (frags.filter(F.col("total") <= 1)
              .select("path", "line_no", *keep,
                      F.lit(1).alias("n_parts"), "payload", "channel", "pad_bits",
                      F.lit(None).cast("string").alias("reject_reason"),
                      F.array(F.struct("line_no", "value")).alias("lines")))

    runs = _fragment_runs((frags if multi is None else multi).filter(F.col("total") > 1), keep)
    # A run that starts at part 1 is one row; each fragment of any other run is a stray.
    rows = runs.select("path", F.explode(
        F.when(F.col("_parts")[0]["part"] == 1, F.array("_parts"))
        .otherwise(F.transform("_parts", lambda p: F.array(p)))).alias("_parts"))
    rows = rows.select("path", F.col("_parts")[0].alias("_first"), F.element_at("_parts", -1).alias("_last"), "_parts")
    cols = {c: F.col(f"_first.{c}") for c in keep}
    if "arrived_at" in keep:
        arrivals = F.transform("_parts", lambda p: p["arrived_at"])
        cols["arrived_at"] = F.when(~F.exists(arrivals, lambda t: t.isNull()), F.array_max(arrivals))
    whole = (F.col("_first.part") == 1) & (F.col("_last.part") == F.col("_last.total"))
    grouped = rows.select(
        "path", F.col("_first.line_no").alias("line_no"), *[cols[c].alias(c) for c in keep],
        F.size("_parts").alias("n_parts"),
        F.array_join(F.transform("_parts", lambda p: p["payload"]), "").alias("payload"),
        F.col("_last.channel").alias("channel"), F.col("_last.pad_bits").alias("pad_bits"),
        F.when(~whole, "incomplete").alias("reject_reason"),
        F.transform("_parts", lambda p: F.struct(p["line_no"].alias("line_no"), p["value"].alias("value"))).alias("lines"))
    return single.unionByName(grouped)


def _fragment_runs(multi: DataFrame, keep: list[str]) -> DataFrame:
    """Runs of successive parts as ``path, _parts``, the fragments in line order.

    Each block of ``BLOCK_LINES`` lines of a file is cut into runs by itself, so a
    file of any length spreads over many tasks.  Only a block's first and last run can
    go on in another block: these two then meet those of the file's other blocks.
    """
    order = ["line_no", "part", "payload", "channel", "pad_bits"]
    lane = ["path", "seq_id"]

    def starts(w, last_total, last_part):
        follows = ((F.col("part") >= 2) & (F.col("part") <= F.col("total"))
                   & (F.lag(last_total).over(w) == F.col("total"))
                   & (F.lag(last_part).over(w) == F.col("part") - 1))
        return ~F.coalesce(follows, F.lit(False))

    def numbered(df, w, start, name):
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn("_start", start).withColumn(name, F.sum(F.col("_start").cast("int")).over(running))

    multi = multi.withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES))
    in_block = Window.partitionBy(*lane, "_block").orderBy(*order)
    pieces = numbered(multi, in_block, starts(in_block, "total", "part"), "_piece").groupBy(*lane, "_block", "_piece").agg(
        F.sort_array(F.collect_list(F.struct(*order, "total", "value", *keep))).alias("_parts"))

    next_piece = F.lead("_piece").over(Window.partitionBy(*lane, "_block").orderBy("_piece"))
    pieces = pieces.withColumn("_open", (F.col("_piece") == 1) | next_piece.isNull())
    pieces = pieces.select(
        *lane, "_block", "_piece", "_parts", F.when(~F.col("_open"), F.col("_block")).alias("_inner"),
        F.col("_parts")[0]["part"].alias("part"), F.col("_parts")[0]["total"].alias("total"),
        F.element_at("_parts", -1)["part"].alias("_last_part"))
    across = Window.partitionBy(*lane, "_inner").orderBy("_block", "_piece")
    begins = (F.col("_piece") > 1) | starts(across, "total", "_last_part")
    return (numbered(pieces, across, begins, "_run").groupBy(*lane, "_inner", "_run")
            .agg(F.sort_array(F.flatten(F.collect_list("_parts"))).alias("_parts")))


def maybe_multipart(value: Column) -> Column:
    """Cheap pre-check: the line's second comma/star field is a number above 1.

    True for every line whose fragment total exceeds 1 (a superset), so the
    full decode of multi-part lines can run on this small subset only.
    """
    total = F.regexp_extract(value, r"^[^,*]*[,*]([0-9]+)(?:[,*]|$)", 1)
    return F.coalesce(total.try_cast("int") > 1, F.lit(False))


def messages(log: DataFrame) -> DataFrame:
    """Dated log lines to assembled messages (see :func:`assemble_messages`)."""
    lines = dated_lines(log)
    frags = accepted_fragments(lines)
    multi = accepted_fragments(lines.filter(maybe_multipart(F.col("value"))))
    return assemble_messages(frags, multi)


def decode_headers(msgs: DataFrame, null_rejected: bool = True) -> DataFrame:
    """Message type, repeat indicator, vessel id and bit length.

    Input: accepted messages.  ``bad_payload`` when the payload is empty or
    has a character outside the six-bit alphabet; its header fields are null.
    """
    df = msgs.filter(F.col("reject_reason").isNull())
    ok = F.coalesce(F.col("payload").rlike(PAYLOAD_PATTERN), F.lit(False))
    df = df.withColumn("reject_reason", F.when(~ok, "bad_payload"))
    df = with_char_values(df, "payload", 7)
    good = F.col("reject_reason").isNull() if null_rejected else F.lit(True)
    df = df.withColumns({
        "msg_type": F.when(good, bits(0, 6).cast("int")),
        "repeat": F.when(good, bits(6, 2).cast("int")),
        "mmsi": F.when(good, bits(8, 30)),
        "bit_length": F.when(good, (6 * F.length("payload") - F.col("pad_bits")).cast("int")),
    })
    return _clean(df)


POSITION_FIELDS = {
    "nav_status": (38, 4), "rot": (42, 8), "sog": (50, 10), "pos_acc": (60, 1),
    "cog": (116, 12), "true_heading": (128, 9), "utc_sec": (137, 6), "regional": (143, 4),
    "raim": (148, 1), "sync_state": (149, 2), "slot_timeout": (151, 3), "sub_message": (154, 14),
}
POSITION_SIGNED = {"lng": (61, 28), "lat": (89, 27)}


def decode_positions(headers: DataFrame, check_type: bool = True,
                     fields: list[str] | None = None, null_rejected: bool = True) -> DataFrame:
    """Raw fields of class A position reports (types 1, 2, 3; 168 bits).

    Input: accepted headers.  ``wrong_length`` unless 168 bits, then (with
    ``check_type``) ``wrong_type`` unless type 1-3.  Coordinates are two's
    complement in 1/10000 minute; ``slot_timeout`` and ``sub_message`` are null
    for type 3, which uses those bits differently.  ``fields`` limits which
    body fields are decoded.
    """
    df = headers.filter(F.col("reject_reason").isNull())
    reason = F.when(F.coalesce(F.col("bit_length"), F.lit(-1)) != 168, "wrong_length")
    if check_type:
        reason = reason.when(~F.col("msg_type").isin(1, 2, 3), "wrong_type")
    df = df.withColumn("reject_reason", reason)
    layout = {**POSITION_FIELDS, **POSITION_SIGNED}
    wanted = fields or list(layout)
    df = with_char_values(df, "payload", [i for f in wanted for i in chars_for(*layout[f])])
    good = F.col("reject_reason").isNull() if null_rejected else F.lit(True)
    out = {}
    for name in wanted:
        offset, width = layout[name]
        value = (signed_bits if name in POSITION_SIGNED else bits)(offset, width).cast("int")
        if name in ("slot_timeout", "sub_message"):
            value = F.when(F.col("msg_type") != 3, value)
        out[name] = F.when(good, value)
    return _clean(df.withColumns(out))


VOYAGE_FIELDS = {
    "version": (38, 2, "int"), "imo": (40, 30, "bigint"), "ship_type": (232, 8, "int"),
    "dim_bow": (240, 9, "int"), "dim_stern": (249, 9, "int"), "dim_port": (258, 6, "int"),
    "dim_starboard": (264, 6, "int"), "pos_type": (270, 4, "int"), "eta": (274, 20, "int"),
    "draught": (294, 8, "int"), "dte": (422, 1, "int"),
}
VOYAGE_TEXT = {"callsign": (70, 7), "name": (112, 20), "dest": (302, 20)}


def decode_voyages(headers: DataFrame, check_type: bool = True,
                   fields: list[str] | None = None, null_rejected: bool = True) -> DataFrame:
    """Identity, ship type, size and destination of voyage reports (type 5).

    Input: accepted headers.  ``wrong_length`` unless 424 bits, then (with
    ``check_type``) ``wrong_type`` unless type 5.  Text fields drop trailing
    ``@`` padding and spaces.  ``fields`` limits which body fields are decoded.
    """
    df = headers.filter(F.col("reject_reason").isNull())
    reason = F.when(F.coalesce(F.col("bit_length"), F.lit(-1)) != 424, "wrong_length")
    if check_type:
        reason = reason.when(F.col("msg_type") != 5, "wrong_type")
    df = df.withColumn("reject_reason", reason)
    wanted = fields or list(VOYAGE_FIELDS) + list(VOYAGE_TEXT)
    numeric = [f for f in wanted if f in VOYAGE_FIELDS]
    df = with_char_values(df, "payload",
                          [i for f in numeric for i in chars_for(*VOYAGE_FIELDS[f][:2])])
    good = F.col("reject_reason").isNull() if null_rejected else F.lit(True)
    out = {}
    for name in wanted:
        if name in VOYAGE_FIELDS:
            offset, width, kind = VOYAGE_FIELDS[name]
            out[name] = F.when(good, bits(offset, width).cast(kind))
        else:
            offset, n = VOYAGE_TEXT[name]
            out[name] = F.when(good, text_bits(F.col("payload"), offset, n))
    return _clean(df.withColumns(out))


def drop_rejected(decoded: DataFrame) -> DataFrame:
    """Keep rows that decoded (null ``reject_reason``)."""
    return decoded.filter(F.col("reject_reason").isNull())


# "Not available" codes of position reports, in raw units.
SOG_NA, COG_NA, LAT_NA, LNG_NA, HEADING_NA, ROT_NA = 1023, 3600, 54600000, 108600000, 511, 128


def position_reports(positions: DataFrame, mask_unavailable: bool = False) -> DataFrame:
    """The dated, scaled nine-column report table.

    Speed and course in tenths become knots and degrees, coordinates in
    1/10000 minute become degrees.  With ``mask_unavailable``, the codes for
    speed 102.3, course 360, latitude 91 and longitude 181 become null.
    ``rot`` stays unsigned.  Keeps ``path, line_no`` to identify the message.
    """
    df = drop_rejected(positions)

    def scaled(col, div, na):
        v = F.col(col) / F.lit(div)
        return F.when(F.col(col) != na, v) if mask_unavailable else v

    return df.select(
        "path", "line_no", F.col("line_date").alias("date"), "mmsi", "nav_status", "rot",
        scaled("sog", 10.0, SOG_NA).alias("sog"),
        scaled("lat", 600000.0, LAT_NA).alias("lat"),
        scaled("lng", 600000.0, LNG_NA).alias("lng"),
        scaled("cog", 10.0, COG_NA).alias("cog"),
        "utc_sec")


def _accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def decoded_positions(log: DataFrame, check_type: bool = True,
                      fields: list[str] | None = None) -> DataFrame:
    """Log to accepted raw position fields, with ``path, line_no, line_date``."""
    headers = decode_headers(messages(log), null_rejected=False)
    return _accepted(decode_positions(headers, check_type, fields, null_rejected=False))


def positions_and_voyages(log: DataFrame, positions: list[str], voyages: list[str]) -> DataFrame:
    """Log to its position and voyage reports side by side, from one decode.

    Columns: ``path, line_no, line_date, mmsi``, then the named raw fields.  Those of
    voyage reports are null on position reports, and the other way round.
    """
    heads = decode_headers(messages(log), null_rejected=False).filter(F.col("reject_reason").isNull())
    layout = {**POSITION_FIELDS, **POSITION_SIGNED, **{f: v[:2] for f, v in VOYAGE_FIELDS.items()}}
    numeric = [f for f in positions + voyages if f not in VOYAGE_TEXT]
    df = with_char_values(heads, "payload", [i for f in numeric for i in chars_for(*layout[f])])
    is_position = F.col("msg_type").isin(1, 2, 3) & (F.col("bit_length") == 168)
    is_voyage = (F.col("msg_type") == 5) & (F.col("bit_length") == 424)
    out = {f: F.when(is_position, (signed_bits if f in POSITION_SIGNED else bits)(*layout[f]).cast("int"))
           for f in positions}
    for f in voyages:
        value = text_bits(F.col("payload"), *VOYAGE_TEXT[f]) if f in VOYAGE_TEXT else bits(*layout[f]).cast(VOYAGE_FIELDS[f][2])
        out[f] = F.when(is_voyage, value)
    return _clean(df.withColumns(out).filter(is_position | is_voyage)).select(
        "path", "line_no", "line_date", "mmsi", *positions, *voyages)


def decoded_voyages(log: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Log to accepted voyage reports, with ``path, line_no, line_date``."""
    headers = decode_headers(messages(log), null_rejected=False)
    return _accepted(decode_voyages(headers, fields=fields, null_rejected=False))
