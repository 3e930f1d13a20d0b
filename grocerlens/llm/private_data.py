r"""Replacing personal data and secrets in texts by surrogates.

Mail addresses, phone and card numbers, IP addresses, secrets and names after a
title are found by pattern.  Each distinct value gets a surrogate from a keyed hash:
the same everywhere, of the same type and format, and for names of the same gender
and script.  Surrogates are checked against each other and against all values found;
where two collide, one is drawn anew, so different values stay different and no
surrogate is somebody's real value in these texts.  Every kind has short values with
few surrogates of the same length, so surrogates get longer when they are drawn again.

Only column functions are used: the values are a table of their own, and only texts
in which something was found are joined with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.workspace import materialize

_WOMAN = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа)"
_MAN = r"(?:Mr|Herr|Monsieur|Señor|Sr|Господин)"
_NAME = r"\p{Lu}[\p{L}'-]+"
_LABEL = r"(?<!\w)(?i:password|passwd|secret|token|api_key)[\"']? ?[=:] ?[\"']?"
#: What is looked for, the first that fits at a place.
_PATTERNS = {
    "mail": r"(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<![\w])AKIA[0-9A-Z]{16}(?!\w)"
    rf"|{_LABEL}(?:(?<=\")[^\"\n]{{8,}}(?=\")|(?<=')[^'\n]{{8,}}(?=')|[^\s\"']{{8,}})",
    "card": r"(?<![\d.+-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
    r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
    r"|(?<![\w.+-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "woman": rf"(?<!\p{{L}}){_WOMAN}\.? {_NAME}(?: {_NAME})?",
    "man": rf"(?<!\p{{L}}){_MAN}\.? {_NAME}(?: {_NAME})?",
}
#: All begin where no word goes on, which one look at the character before settles at most places.
_ANY = r"(?<!\w)(?:" + "|".join(f"(?:{pattern})" for pattern in _PATTERNS.values()) + ")"
#: What stays as it is at the start of a mention: a title, a secret's label, a country code.
_KEPT = rf"^(?:(?:{_WOMAN}|{_MAN})\.? |{_LABEL}|\+\d{{1,3}}(?=[ .(-]))"
_HEX = "0123456789abcdef"


def _type(mention: Column) -> Column:
    """Which pattern a mention fits."""
    kind = F.lit("secret")
    for name in ("man", "woman", "address", "phone", "card", "mail"):
        pattern = rf"^(?:{_PATTERNS[name]})$"
        kind = F.when(F.regexp_like(mention, F.lit(pattern)), F.lit(name)).otherwise(kind)
    return kind


def _value(kind: Column, mention: Column) -> Column:
    """What a mention stands for, however it is written."""
    own = F.regexp_replace(mention, _KEPT, "")
    return (
        F.when(kind.isin("phone", "card"), F.regexp_replace(own, r"\D", ""))
        .when(kind == "mail", F.lower(mention))
        .otherwise(own)
    )


def _byte(digest: Column, place: Column) -> Column:
    """A number from 0 to 255 out of a hexadecimal digest, by place from 1."""
    return F.conv(F.substr(digest, F.pmod(place, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _pick(letters: str, number: Column) -> Column:
    return F.substr(F.lit(letters), F.pmod(number, F.lit(len(letters))) + 1, F.lit(1))


def _alike(kind: Column, value: Column, digest: Column) -> Column:
    """Random characters of the same kinds as those of ``value``.

    Punctuation stays, but for secrets that have little else.
    """
    is_marks = (kind == "secret") & (F.char_length(F.regexp_replace(value, r"\p{Punct}", "")) < 4)
    is_hex = F.regexp_like(value, F.lit("^[0-9a-f]+$")) & F.regexp_like(value, F.lit("[a-f]"))

    def character(place: Column) -> Column:
        own, number = F.substr(value, place, F.lit(1)), _byte(digest, place)
        return (
            F.when(is_hex, _pick(_HEX, number))
            .when(own == "0", _pick("0123456789", number))
            .when(own.between("1", "9"), _pick("123456789", number))
            .when(own.between("a", "z"), _pick("abcdefghijklmnopqrstuvwxyz", number))
            .when(own.between("A", "Z"), _pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", number))
            .when(own.between("а", "я"), _pick("абвгдежзийклмнопрстуфхцчшщыэюя", number))
            .when(own.between("А", "Я"), _pick("АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЫЭЮЯ", number))
            .when(own > "\x7f", _pick("abcdefghijklmnopqrstuvwxyz", number))
            .when(is_marks, _pick("!#$%&*+?@^~", number))
            .otherwise(own)
        )

    places = F.when(F.char_length(value) > 0, F.sequence(F.lit(1), F.char_length(value)))
    return F.array_join(F.transform(F.coalesce(places, F.array().cast("array<int>")), character), "")


def _name(kind: Column, value: Column, digest: Column, draw: Column) -> Column:
    """As many made-up names as ``value`` has, with endings of its gender, in its script.

    Each draw adds a syllable.
    """

    def names(consonants: str, vowels: str, woman: str, man: str) -> Column:
        def name(place: Column) -> Column:
            def sound(i: Column) -> Column:
                letter = F.substr(digest, place * 8 + i, F.lit(1))
                return F.when(i % 2 == 1, F.translate(letter, _HEX, vowels)).otherwise(F.translate(letter, _HEX, consonants))

            sounds = F.array_join(F.transform(F.sequence(F.lit(2), draw * 2 + 6), sound), "")
            return F.initcap(F.concat(sounds, F.when(kind == "woman", woman).otherwise(man)))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.size(F.split(value, " ")) - 1), name), " ")

    return F.when(
        F.regexp_like(value, F.lit(r"\p{IsCyrillic}")), names("бвгдзклмнпрстфхц", "аеиоуаеиоуаеиоуа", "на", "нов")
    ).otherwise(names("bcdfghklmnprstvz", "aeiouaeiouaeioua", "na", "nor"))


def _card(digits: Column) -> Column:
    """``digits`` with the last one changed to make the card number's check sum right."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.lit(15)),
        F.lit(0),
        lambda total, place: total
        + F.when(place % 2 == 0, F.substr(digits, place, F.lit(1)).cast("int")).otherwise(
            F.element_at(
                F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                F.substr(digits, place, F.lit(1)).cast("int") + 1,
            )
        ),
    )
    return F.concat(F.substr(digits, F.lit(1), F.lit(15)), F.pmod(-total, F.lit(10)).cast("string"))


def _surrogate(key: str, kind: Column, value: Column, draw: Column) -> Column:
    """The ``draw``-th surrogate of a value, from the third on with more and more characters added."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, draw.cast("string")), 512)
    alike = _alike(kind, value, digest)
    added = F.substr(digest, F.lit(65), F.greatest(draw - 1, F.lit(0)))
    beyond = F.least(F.floor(draw / 8), F.lit(2)) * 256  # numbers that no real address has
    octets = F.transform(
        F.sequence(F.lit(1), F.lit(4)),
        lambda place: (F.pmod(_byte(digest, place), F.lit(223)) + 1 + beyond).cast("string"),
    )
    return (
        F.when(kind == "address", F.array_join(octets, "."))
        .when(kind == "card", _card(F.concat(F.substr(value, F.lit(1), F.lit(1)), F.substr(alike, F.lit(2)))))
        .when(
            kind == "mail",
            F.concat(added, F.regexp_replace(alike, r"@([^.]*).*$", "@$1"), F.lit(".example.com")),
        )
        .when(kind.isin("woman", "man"), _name(kind, value, digest, draw))
        .when(kind == "phone", F.concat(alike, F.translate(added, "abcdef", "012345")))
        .when(F.startswith(value, F.lit("AKIA")), F.concat(F.lit("AKIA"), F.substr(alike, F.lit(5))))
        .otherwise(F.concat(alike, added))
    )


def _written_like(kind: Column, mention: Column, surrogate: Column) -> Column:
    """A surrogate in the format of one mention: with its separators, title, label or country code."""
    own = F.regexp_replace(mention, _KEPT, "")
    kept = F.substr(mention, F.lit(1), F.char_length(mention) - F.char_length(own))

    def character(place: Column) -> Column:
        digits = F.char_length(F.regexp_replace(F.substr(own, F.lit(1), place), r"\D", ""))
        written = F.substr(own, place, F.lit(1))
        return F.when(written.between("0", "9"), F.substr(surrogate, digits, F.lit(1))).otherwise(written)

    spaced = F.concat(
        F.array_join(F.transform(F.sequence(F.lit(1), F.char_length(own)), character), ""),
        F.substr(surrogate, F.char_length(F.regexp_replace(own, r"\D", "")) + 1),  # digits added to a short number
    )
    return F.concat(kept, F.when(kind.isin("phone", "card"), spaced).otherwise(surrogate))


def draw_surrogates(values: DataFrame, key: str, surrogate=_surrogate) -> DataFrame:
    """A surrogate for each row of ``values`` (kind, value), all different and none of them a value."""
    spark = values.sparkSession
    waiting = values.select("kind", "value", F.lit(0).alias("draw"))
    done: list[DataFrame] = []
    while True:
        drawn = waiting.withColumn("surrogate", surrogate(key, F.col("kind"), F.col("value"), F.col("draw")))
        taken = reduce(
            DataFrame.unionByName, [one.select("surrogate") for one in done], values.select(F.col("value").alias("surrogate"))
        ).distinct()
        first = Window.partitionBy("surrogate").orderBy("kind", "value")  # few rows share a surrogate
        checked = materialize(
            drawn.withColumn("place", F.row_number().over(first))
            .join(taken.withColumn("taken", F.lit(True)), "surrogate", "left")
            .withColumn("free", F.col("taken").isNull() & (F.col("place") == 1)),
            spark,
            "surrogates",
        )
        done.append(checked.where("free").select("kind", "value", "surrogate"))
        waiting = checked.where("not free").select("kind", "value", (F.col("draw") + 1).alias("draw"))
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, done)


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text and any others) with surrogates in ``text``, and ``n_replaced``.

    Runs with the same ``key`` give the same surrogates for the same values, but for
    those redrawn after a collision.  Texts in which nothing is found, null ones
    among them, stay as they are.  Rows are neither dropped nor merged, and rows with
    equal or null doc_ids are told apart by their text.
    """
    docs = docs.drop("n_replaced")
    rows = docs.select("doc_id", F.col("text").cast("string"), F.struct("*").alias("row"))
    has_any = F.coalesce(F.regexp_like("text", F.lit(_ANY)), F.lit(False))
    found = rows.where(has_any)
    mentions = materialize(
        found.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .select(
            "doc_id", "text_hash", F.posexplode(F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))).alias("place", "mention")
        )
        .withColumn("kind", _type(F.col("mention")))
        .withColumn("value", _value(F.col("kind"), F.col("mention"))),
        docs.sparkSession,
        "private-mentions",
    )
    drawn = draw_surrogates(mentions.select("kind", "value").distinct(), key)
    by_text = (
        mentions.join(drawn, ["kind", "value"])
        .withColumn("written", _written_like(F.col("kind"), F.col("mention"), F.col("surrogate")))
        .groupBy(F.col("doc_id").alias("own_id"), "text_hash")
        .agg(F.sort_array(F.collect_set(F.struct("place", "written"))).alias("surrogates"))
    )
    between = F.split("text", _ANY, -1)
    pieces = F.zip_with(
        between,
        F.transform("surrogates", lambda one: one["written"]),
        lambda plain, written: F.concat(plain, F.coalesce(written, F.lit(""))),
    )
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.xxhash64("text") == F.col("text_hash"))
    replaced = found.join(by_text, same).select(
        F.col("row").withField("text", F.array_join(pieces, "")).alias("row"), F.size("surrogates").alias("n_replaced")
    )
    clean = rows.where(~has_any).select("row", F.lit(0).alias("n_replaced"))
    return replaced.unionByName(clean).select("row.*", "n_replaced")
