"""JSON checks shared by the payload and lake readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (NaN and Infinity allowed); false for null text.

    Spark's reader stops after the first value, so the text is read as an
    array's first element with a mark behind it: what follows an object, or a
    second one, then shows.
    """
    marked = F.concat(F.lit("["), text, F.lit(',"end"]'))
    parsed = F.from_json(marked, "array<string>", {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == "end") & F.ltrim(F.translate(text, "\t\r\n", "   ")).startswith("{")
    return F.coalesce(whole, F.lit(False))


def json_number_text(c: Column) -> Column:
    """Text of a JSON value read into a string field, with bare NaN and Infinity unquoted.

    Read as text, a bare ``NaN`` or ``Infinity`` token comes back quoted
    (``"Infinity"``), while a quoted JSON string comes back without quotes.
    """
    return F.regexp_replace(c, r'^"([+-]?(?:NaN|Infinity))"$', "$1")
