r"""Delimited files whose columns aren't known beforehand.

Input is one row per physical line: ``(file_name, line_no, line)``.  Line 1 names a
file's columns; its separator is whichever of tab, comma and ``|`` it holds most.  Each
column's type is found from all its values over all files: a single aggregate counts
how many of them can be read as each type, so the values are looked at once and only
counts are shuffled.  The lines are then written as a typed table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.functions import parse_trans_date
from grocerlens.sources.till_export import NULL_TOKENS, SEPARATORS, line_text, split_fields, unquote
from grocerlens.workspace import materialize

_INTEGER = r"^-?(0|[1-9][0-9]*)\z"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
#: Digits that a decimal type can hold.
_MOST_DIGITS = 38


@dataclass
class UnknownExports:
    """Found types with their counts, the typed lines, and the lines that could not be split."""

    columns: DataFrame
    typed: DataFrame
    quarantine: DataFrame


def _headers(raw: DataFrame) -> DataFrame:
    """``(file_name, sep, names)`` of each file with a line 1; a header stored twice counts once."""
    first = raw.where("line_no = 1").select("file_name", line_text().alias("header"))
    header = F.col("header")
    found = [F.char_length(header) - F.char_length(F.translate(header, sep, "")) for sep in SEPARATORS]
    sep = F.lit(SEPARATORS[-1])
    for one, count in reversed(list(zip(SEPARATORS[:-1], found[:-1], strict=True))):
        sep = F.when(count == F.greatest(*found), F.lit(one)).otherwise(sep)
    return (
        first.groupBy("file_name")
        .agg(F.min("header").alias("header"))
        .withColumn("sep", sep)
        .select("file_name", "sep", _values(split_fields(header, F.col("sep")), F.col("sep")).alias("names"))
    )


def _values(fields: Column, sep: Column) -> Column:
    """Fields without the quotes that comma files put around them."""
    return F.when(sep == ",", F.transform(fields, unquote)).otherwise(fields)


def _as_decimal(precision: int, scale: int) -> str | None:
    """The decimal type with room for the widest whole part and the longest fraction."""
    return f"decimal({max(precision + scale, 1)},{scale})" if precision + scale <= _MOST_DIGITS else None


def _count_types(good: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per column name: values that are filled, missing and readable as each type."""
    each = good.select(F.inline(F.arrays_zip(F.col("names").alias("column"), F.col("values").alias("value"))))
    value = F.col("value")
    whole = F.regexp_extract(value, _NUMBER, 1)
    fraction = F.char_length(F.regexp_extract(value, _NUMBER, 2)) - 1
    is_number = value.rlike(_NUMBER) & (F.char_length(F.translate(value, "-.", "")) <= _MOST_DIGITS)
    counts = {
        "filled": F.count("value"),
        "missing": F.count_if(value.isNull()),
        "integers": F.count_if(value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull()),
        "numbers": F.count_if(is_number),
        "times": F.count_if(parse_trans_date("value").isNotNull()),
    }
    widest = {
        "whole_digits": F.max(F.when(is_number, F.char_length(whole))),
        "fraction_digits": F.max(F.when(is_number, F.greatest(fraction, F.lit(0)))),
    }
    counted = each.groupBy("column").agg(*(one.alias(name) for name, one in (counts | widest).items()))
    named = headers.select(F.explode("names").alias("column")).distinct()  # a file may have no other line
    found = named.join(counted, "column", "left").fillna(0)
    fits = F.when(F.col("filled") == 0, "string")
    for name, kind in (("integers", "bigint"), ("numbers", "decimal"), ("times", "timestamp")):
        fits = fits.when(F.col(name) == F.col("filled"), kind)
    return found.select("column", fits.otherwise("string").alias("type"), *counts, *widest)


def _typed(good: DataFrame, types: list) -> DataFrame:
    """The lines with a column for each name, in its type; a name that a file lacks is null there.

    Names that differ only in case, are empty or already taken get a number added.
    """
    taken, columns = {"file_name", "line_no"}, []
    for row in types:
        name, again = row["column"] or "column", 1
        while name.lower() in taken:
            again += 1
            name = f"{row['column'] or 'column'}_{again}"
        taken.add(name.lower())
        value = F.get("values", F.array_position("names", F.lit(row["column"])) - 1)
        if row["type"] == "timestamp":
            value = parse_trans_date(value)
        elif row["type"] == "bigint":
            value = value.cast("bigint")
        elif row["type"] == "decimal":
            kind = _as_decimal(row["whole_digits"], row["fraction_digits"])
            value = value.cast(kind) if kind else value  # no decimal type holds all of them: kept as text
        columns.append(value.alias(name))
    return good.select("file_name", "line_no", *columns)


def read_unknown_exports(raw: DataFrame) -> UnknownExports:
    """Split ``raw`` export lines, find each column's type and write the typed lines.

    Blank lines are skipped; ``NULL``, ``\\N`` and empty fields are missing values.  Lines with
    more or fewer fields than their file's line 1, and all lines of files without one, go to the
    quarantine and aren't counted.  Of a name that a file has twice, both columns are counted and
    the first is kept in the table.
    """
    spark = raw.sparkSession
    headers = _headers(raw)
    sep, text = F.col("sep"), line_text()
    values = F.transform(
        _values(split_fields(text, sep), sep), lambda value: F.when(~value.isin(*NULL_TOKENS), value)
    )
    lines = (
        raw.where((F.col("line_no") != 1) & (text != ""))
        .join(headers, "file_name", "left")
        .withColumn("values", values)
        .withColumn("good", F.coalesce(F.size("values") == F.size("names"), F.lit(False)))
        .select("file_name", "line_no", "names", F.when(F.col("good"), F.col("values")).alias("values"), "good",
                F.when(~F.col("good"), F.col("line")).alias("line"))
    )
    stored = materialize(lines, spark, "unknown-lines")
    good = stored.where("good")
    found = materialize(_count_types(good, headers), spark, "unknown-columns")
    types = found.orderBy("column").collect()  # one row per column of the table to write
    return UnknownExports(
        columns=found.drop("whole_digits", "fraction_digits"),
        typed=materialize(_typed(good, types), spark, "unknown-typed"),
        quarantine=stored.where("not good").select("file_name", "line_no", "line"),
    )
