"""Avro binary encoding of the four-field reading record, as Spark column expressions.

The reading topic carries registry-framed Avro: byte 0 is a zero magic byte, bytes
1-4 the writer schema id as a big-endian int, then the Avro binary body of
``name string, sensorId int, temperature float, datetimeMs long``:

* int and long are zig-zag encoded, then written as base-128 varints
  (low 7 bits first, high bit set on every byte but the last);
* a string is its UTF-8 byte length as a long, then the bytes;
* a float is the 4-byte little-endian IEEE-754 single.

The codec works on the hexadecimal text of the value (``hex``/``unhex``), so it is
built from regular expressions, ``conv`` and ``aggregate`` only and runs inside
the JVM on every executor with no Python worker.  ``from_avro``/``to_avro`` need
the optional spark-avro module and accept trailing bytes, which the framing rules
here reject, so they are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.bind import let

# Regular expressions over upper-case hex text.  A varint is up to N-1 bytes
# with the continuation bit set followed by one byte without it.
_CONT_BYTE = "[89A-F][0-9A-F]"
_LAST_BYTE = "[0-7][0-9A-F]"
INT_VARINT = f"(?:{_CONT_BYTE}){{0,4}}{_LAST_BYTE}"
LONG_VARINT = f"(?:{_CONT_BYTE}){{0,9}}{_LAST_BYTE}"
# sensorId varint, 4 float bytes, datetimeMs varint, and nothing after them.
_TAIL = f"^({INT_VARINT})([0-9A-F]{{8}})({LONG_VARINT})$"

_MAX_HEX = 1 << 30  # "rest of the string" length for substring


def _shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def _shift_right_unsigned(value: Column, bits: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, bits)


def varint_value(hex_varint: Column) -> Column:
    """Unsigned value of a base-128 varint given as hex text (null when empty)."""
    n_bytes = F.length(hex_varint) / 2
    folded = F.aggregate(
        F.sequence(F.lit(0), (n_bytes - 1).cast("int")),
        F.lit(0).cast("long"),
        lambda acc, i: acc.bitwiseOR(
            _shift_left(
                F.conv(F.substring(hex_varint, i * 2 + 1, 2), 16, 10).cast("long").bitwiseAND(127),
                i * 7,
            )
        ),
    )
    # A one-byte varint (short names, small ids) is its own value: skip the fold.
    return F.when(F.length(hex_varint) == 2, F.conv(hex_varint, 16, 10).cast("long")).when(
        F.length(hex_varint) > 0, folded
    )


def zigzag_decode(unsigned: Column) -> Column:
    """Signed value of a zig-zag encoded long."""
    return F.shiftrightunsigned(unsigned, 1).bitwiseXOR(-(unsigned.bitwiseAND(1)))


def zigzag_encode(signed: Column) -> Column:
    """Zig-zag encoding of a signed long (as a long whose bits are unsigned)."""
    value = signed.cast("long")
    return F.shiftleft(value, 1).bitwiseXOR(F.shiftright(value, 63))


def float_from_le_hex(hex8: Column) -> Column:
    """The float whose 4 little-endian bytes are given as 8 hex characters."""
    big_endian = F.concat(
        F.substring(hex8, 7, 2), F.substring(hex8, 5, 2), F.substring(hex8, 3, 2), F.substring(hex8, 1, 2)
    )
    return float_from_bits(F.conv(big_endian, 16, 10).cast("long"))


def float_from_bits(bits: Column) -> Column:
    """The float whose IEEE-754 single bits are given as a long in [0, 2^32)."""
    sign = F.shiftright(bits, 31).bitwiseAND(1)
    exponent = F.shiftright(bits, 23).bitwiseAND(255)
    mantissa = bits.bitwiseAND(0x7FFFFF)
    # Every product below is exact in double: a 24-bit integer times a power of two.
    magnitude = (
        F.when(exponent == 255, F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exponent == 0, mantissa.cast("double") * F.pow(F.lit(2.0), F.lit(-149.0)))
        .otherwise((mantissa + 0x800000).cast("double") * F.pow(F.lit(2.0), (exponent - 150).cast("double")))
    )
    return F.when(sign == 1, -magnitude).otherwise(magnitude).cast("float")


def float_to_bits(value: Column) -> Column:
    """IEEE-754 single bits (as a long in [0, 2^32)) of a float column.

    NaN maps to the canonical quiet NaN 0x7FC00000, as Java's ``floatToIntBits``.
    """

    def from_magnitude(v: Column) -> Column:
        a = F.abs(v)
        negative = (v < 0) | ((v == 0) & (v.cast("string") == "-0.0"))
        sign = F.when(negative, F.lit(1 << 31).cast("long")).otherwise(F.lit(0).cast("long"))

        def from_exponent(e0: Column) -> Column:
            # log2 may be off by one next to a power of two; correct it exactly.
            e1 = (
                F.when(F.pow(F.lit(2.0), e0.cast("double")) > a, e0 - 1)
                .when(F.pow(F.lit(2.0), (e0 + 1).cast("double")) <= a, e0 + 1)
                .otherwise(e0)
            )

            def assemble(e: Column) -> Column:
                normal_bits = F.shiftleft((e + 127).cast("long"), 23).bitwiseOR(
                    (a / F.pow(F.lit(2.0), e.cast("double")) * 8388608.0 - 8388608.0).cast("long")
                )
                subnormal_bits = (a * F.pow(F.lit(2.0), F.lit(149.0))).cast("long")
                magnitude_bits = (
                    F.when(a == 0, F.lit(0).cast("long"))
                    .when(a == float("inf"), F.lit(0x7F800000).cast("long"))
                    .when(e < -126, subnormal_bits)
                    .otherwise(normal_bits)
                )
                return F.when(F.isnan(v), F.lit(0x7FC00000).cast("long")).otherwise(sign.bitwiseOR(magnitude_bits))

            return let(e1, assemble)

        return let(F.floor(F.log2(a)).try_cast("int"), from_exponent)

    return let(value.cast("float").cast("double"), from_magnitude)


def _byte_hex(byte_value: Column) -> Column:
    return F.lpad(F.hex(byte_value), 2, "0")


def float_to_le_hex(value: Column) -> Column:
    """8 hex characters of the little-endian bytes of a float."""
    return let(
        float_to_bits(value),
        lambda bits: F.concat(*[_byte_hex(F.shiftright(bits, 8 * k).bitwiseAND(255)) for k in range(4)]),
    )


def varint_hex(unsigned: Column) -> Column:
    """Hex text of the base-128 varint of an unsigned long (given as a signed long)."""

    def render(u: Column) -> Column:
        n_bytes = F.lit(1)
        for k in range(1, 9):
            n_bytes = n_bytes + F.when((u < 0) | (u >= F.lit(1 << (7 * k))), 1).otherwise(0)
        # A negative long has its top bit set and needs all 10 bytes.
        n_bytes = n_bytes + F.when(u < 0, 1).otherwise(0)
        return let(
            n_bytes,
            lambda n: F.array_join(
                F.transform(
                    F.sequence(F.lit(0), n - 1),
                    lambda i: _byte_hex(
                        _shift_right_unsigned(u, i * 7).bitwiseAND(127).bitwiseOR(F.when(i < n - 1, 128).otherwise(0))
                    ),
                ),
                "",
            ),
        )

    return let(unsigned, render)


def encode_frame(schema_id: Column, name: Column, sensor_id: Column, temperature: Column, datetime: Column) -> Column:
    """Registry-framed Avro value (binary) of one reading or average record."""
    header = F.concat(F.lit("00"), F.lpad(F.hex(schema_id.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))
    body = F.concat(
        varint_hex(zigzag_encode(F.octet_length(name))),
        F.hex(name),
        varint_hex(zigzag_encode(sensor_id)),
        float_to_le_hex(temperature),
        varint_hex(zigzag_encode(F.unix_millis(datetime))),
    )
    return F.unhex(F.concat(header, body))


FRAME_FIELDS = ["schema_id", "name", "sensorId", "temperature", "datetimeMs", "failure"]


def decode_frames(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded fields of the framed record in ``value_col`` to ``df``.

    Adds ``schema_id`` (the header's id, null when the header itself is
    unusable), the four record fields ``name``, ``sensorId``, ``temperature`` and
    ``datetimeMs``, and ``failure``: null for a well-formed frame, else
    ``null_value``, ``short_frame``, ``bad_magic`` or ``bad_body``.  Checking the
    schema id against a registry is left to the caller.

    The work is staged in successive projections so that each costly piece (the
    hex text, each regular expression) is computed once per row; Catalyst keeps
    such projections apart instead of inlining a repeated expensive expression.
    """
    value = F.col(value_col)
    staged = df.withColumns({"_h": F.hex(value), "_n": F.octet_length(value)})
    h = F.col("_h")
    staged = staged.withColumns(
        {
            "_hdr_ok": value.isNotNull() & (F.col("_n") >= 5) & (F.substring(h, 1, 2) == "00"),
            "_body": F.substring(h, 11, _MAX_HEX),
        }
    )
    body = F.col("_body")
    staged = staged.withColumn("_lenv", F.regexp_extract(body, f"^({LONG_VARINT})", 1))
    lenv = F.col("_lenv")
    staged = staged.withColumn("_name_len", zigzag_decode(varint_value(lenv)))
    name_len = F.col("_name_len")
    # Compare by division so that a corrupt, huge length cannot overflow.
    name_fits = (F.length(lenv) > 0) & (name_len >= 0) & (name_len <= F.floor((F.length(body) - F.length(lenv)) / 2))
    staged = staged.withColumn("_name_chars", F.when(name_fits, (name_len * 2).cast("int")))
    chars = F.col("_name_chars")
    staged = staged.withColumns(
        {
            "_name_hex": F.substring(body, F.length(lenv) + 1, chars),
            "_parts": F.split(
                F.regexp_replace(F.substring(body, F.length(lenv) + 1 + chars, _MAX_HEX), _TAIL, "$1,$2,$3"), ","
            ),
        }
    )
    parts = F.col("_parts")
    tail_ok = F.size(parts) == 3
    staged = staged.withColumns(
        {
            "_sid_u": F.when(tail_ok, varint_value(parts[0])),
            "_ms_u": F.when(tail_ok, varint_value(parts[2])),
            "_float_bits": F.when(
                tail_ok,
                F.conv(
                    F.concat(
                        F.substring(parts[1], 7, 2),
                        F.substring(parts[1], 5, 2),
                        F.substring(parts[1], 3, 2),
                        F.substring(parts[1], 1, 2),
                    ),
                    16,
                    10,
                ).cast("long"),
            ),
        }
    )
    staged = staged.withColumn("_ms", zigzag_decode(F.col("_ms_u")))
    sid_u, ms = F.col("_sid_u"), F.col("_ms")
    # Spark timestamps hold microseconds in a long; larger millisecond values cannot be represented.
    ms_limit = F.lit(9_223_372_036_854_775).cast("long")
    name = F.unhex(F.col("_name_hex")).cast("string")
    body_ok = chars.isNotNull() & F.is_valid_utf8(name) & tail_ok & (sid_u < F.lit(1 << 32).cast("long")) & (ms <= ms_limit) & (ms >= -ms_limit)
    failure = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.col("_n") < 5, F.lit("short_frame"))
        .when(F.substring(h, 1, 2) != "00", F.lit("bad_magic"))
        .when(~F.coalesce(body_ok, F.lit(False)), F.lit("bad_body"))
    )
    staged = staged.withColumn("failure", failure)
    ok = F.col("failure").isNull()
    unsigned_id = F.conv(F.substring(h, 3, 8), 16, 10).cast("long")
    schema_id = F.when(unsigned_id >= (1 << 31), unsigned_id - (1 << 32)).otherwise(unsigned_id).cast("int")
    out = staged.withColumns(
        {
            "schema_id": F.when(F.col("_hdr_ok"), schema_id),
            "name": F.when(ok, name),
            "sensorId": F.when(ok, zigzag_decode(sid_u).cast("int")),
            "temperature": F.when(ok, float_from_bits(F.col("_float_bits"))),
            "datetimeMs": F.when(ok, F.timestamp_millis(ms)),
        }
    )
    temporaries = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    return out.drop(*temporaries)
