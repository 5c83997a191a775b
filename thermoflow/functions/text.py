"""Rendering numbers and times as text, JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoflow.functions.bind import let, let_struct

_NUMBER = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?$"


def shortest_text(value: Column) -> Column:
    """The JVM's text of a double, shortened where a shorter form reads back the same.

    Before Java 19, ``Double.toString`` sometimes prints a digit or two more
    than needed (2^-24 prints as 5.9604644775390625E-8).  Such texts have 17 or
    more significant digits; for them the 16- and 15-digit forms are tried and
    the shortest one that parses back to the same double wins.  Subnormal values
    also try 1 to 3 digits (4.9E-324 is 5e-324).
    """

    def choose(s: Column) -> Column:
        v, text, significant = s["v"], s["text"], s["significant"]
        shortened = text
        for digits in (16, 15):
            candidate = F.format_string(f"%.{digits - 1}e", v)
            shortened = F.when((significant > digits) & (candidate.cast("double") == v), candidate).otherwise(shortened)
        tiny = text
        for digits in (3, 2, 1):
            candidate = F.format_string(f"%.{digits - 1}e", v)
            tiny = F.when((significant > digits) & (candidate.cast("double") == v), candidate).otherwise(tiny)
        subnormal = (F.abs(v) < F.lit(2.2250738585072014e-308)) & (v != 0)
        return F.when(significant >= 17, shortened).when(subnormal, tiny).otherwise(text)

    def measure(v: Column) -> Column:
        text = v.cast("string")
        mantissa = F.regexp_extract(text, r"^-?([0-9.]+)", 1)
        significant = F.length(F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"^0+|0+$", ""))
        return let_struct(choose, v=v, text=text, significant=significant)

    return let(value.cast("double"), measure)


def plain_decimal(value: Column) -> Column:
    """Shortest round-trip decimal text of a double, without exponent.

    Whole numbers have no decimal point (``5.0`` gives ``5``), and
    ``69.35400000000001`` stays as is.  Scientific notation is expanded into
    plain digits.  NaN and infinities keep their JVM names.
    """

    def expand(p: Column) -> Column:
        text, sign, whole, frac, exp_text = p["text"], p["sign"], p["whole"], p["frac"], p["exp"]
        frac_trimmed = F.regexp_replace(frac, "0+$", "")
        plain = F.when(frac_trimmed == "", F.concat(sign, whole)).otherwise(
            F.concat(sign, whole, F.lit("."), frac_trimmed)
        )
        digits = F.regexp_replace(F.concat(whole, frac_trimmed), "^0+(?=.)", "")
        point = F.length(whole) + F.when(exp_text == "", F.lit(0)).otherwise(exp_text.cast("int"))
        n_digits = F.length(digits)
        scientific = F.concat(
            sign,
            F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= n_digits, F.concat(digits, F.repeat(F.lit("0"), point - n_digits)))
            .otherwise(F.concat(F.substring(digits, 1, point), F.lit("."), F.substring(digits, point + 1, 1 << 20))),
        )
        return F.when(~text.rlike(_NUMBER), text).when(exp_text == "", plain).otherwise(scientific)

    def split(text: Column) -> Column:
        return let_struct(
            expand,
            text=text,
            sign=F.regexp_extract(text, _NUMBER, 1),
            whole=F.regexp_extract(text, _NUMBER, 2),
            frac=F.regexp_extract(text, _NUMBER, 3),
            exp=F.regexp_extract(text, _NUMBER, 4),
        )

    return let(shortest_text(value), split)


def two_decimals(value: Column) -> Column:
    """A double with exactly two decimals, rounded half to even on its exact binary value.

    ``format_number`` rounds the exact binary value with HALF_EVEN, so 0.125
    gives 0.12 and 2.675 (stored just below) gives 2.67; its grouping commas
    are removed.
    """
    return F.regexp_replace(F.format_number(value.cast("double"), 2), ",", "")


def parse_json_object(text: Column) -> Column:
    """The text as a VARIANT if it is one JSON object and nothing else, else null.

    The parser stops at the end of the first value, so the text must also parse
    inside a list and inside another object; text after the object breaks these.
    """
    parses = lambda wrapped: F.try_parse_json(wrapped).isNotNull()
    whole = parses(F.concat(F.lit("["), text, F.lit("]"))) & parses(F.concat(F.lit('{"x":'), text, F.lit("}")))
    return F.when(text.rlike(r"^\s*\{") & whole, F.try_parse_json(text))


def utc_day(timestamp: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone is."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))
