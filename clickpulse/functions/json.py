"""JSON helpers: one strict parse per message, and typed fields read from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An integer: optional minus sign and decimal digits, nothing else.
INTEGER = r"^-?[0-9]+\z"
# A whole number, also written with zeros after the point.
WHOLE = r"^-?[0-9]+(?:\.0*)?\z"
# A decimal number in JSON syntax, also accepted inside a string.
NUMBER = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
DIGITS = r"^[0-9]+\z"


def select_once(df: DataFrame, *columns: str | Column) -> DataFrame:
    """``df.select(*columns)``, where no expression is computed again for a filter or another use of its column.

    The columns are the output of a generator, which the optimizer doesn't copy expressions out of.
    """
    return df.select(F.explode(F.array(F.struct(*columns))).alias("_row")).select("_row.*")


def with_object(df: DataFrame, text: Column, fields: list[str], name: str = "json") -> DataFrame:
    """Add column ``name``: the named fields of each text's JSON object, as text and whether it was quoted.

    The column is null unless the whole text is one object.

    The text is read as the first element of an array whose second one marks the
    end, so anything after the object, a bracket too, makes it invalid. The parse
    is the output of a generator: however many fields are read from it and how
    often, each text is parsed once. Every row stays.
    """
    schema = "array<struct<{}, _end boolean>>".format(", ".join(f"`{f}` variant" for f in fields))
    array = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":true}]')), schema,
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = df.select("*", F.explode(F.array(array)).alias(name))
    closed = (F.size(name) == 2) & F.get(name, F.lit(1))["_end"]
    element = F.get(name, F.lit(0))
    read = [F.struct(F.try_variant_get(element[f], "$", "string").alias("text"),
                     (F.schema_of_variant(element[f]) == "STRING").alias("quoted")).alias(f) for f in fields]
    value = F.when(closed & element.isNotNull(), F.struct(*read))
    return parsed.select(*df.columns, F.explode(F.array(value)).alias(name))


def as_string(field: Column) -> Column:
    """A JSON string; null for numbers, objects and anything else."""
    return F.when(field["quoted"], field["text"])


def long_value(text: Column) -> Column:
    """Text holding a whole number, also written like ``1.5e3`` or ``7.0``, as BIGINT; null if it is out of range or not whole."""
    double = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return (F.when(text.rlike(WHOLE), F.substring_index(text, ".", 1).try_cast("bigint"))
            .when(text.rlike("[eE]") & (double == F.rint(double)), double.try_cast("bigint")))


def as_long(field: Column) -> Column:
    """A whole JSON number, or a string holding one, as BIGINT."""
    return long_value(field["text"])


def as_double(field: Column) -> Column:
    """A JSON number, or a string holding one, as DOUBLE; null if it is too large."""
    number = F.when(field["text"].rlike(NUMBER), field["text"].try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def as_epoch(field: Column) -> Column:
    """A whole JSON number, or a string of decimal digits, as BIGINT."""
    return F.when(~field["quoted"] | field["text"].rlike(DIGITS), as_long(field))
