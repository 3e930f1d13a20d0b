"""How far the wording of each source departs from the other sources of its language.

A mixture of sources is audited by the shares of its terms.  Whoever adds a source wants to
know which others it resembles, and which terms set it apart from the language as a whole.

Shares are whole billionths and all sums are of integers, so that a result never depends on
the order in which tasks finish.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.llm.batches import map_batches
from grocerlens.workspace import materialize, ship_package

#: A term is a run of ASCII letters and characters beyond ASCII; this is what separates terms.
BETWEEN_TERMS = r"[\x00-\x60\x7B-\x7F]+"

#: Documents that a language must have with a term.
FEWEST_DOCS = 3
#: Terms listed for each source.
MOST_TERMS = 200

_UNIT = 1_000_000_000
#: Counts handled by one task, and cells of the table of shares that it holds at once.
SHARD_COUNTS = 200_000
SHARD_CELLS = 1 << 21


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term, and the number of its ``docs``, by lang and source."""

    def count(slices):
        for piece in slices:
            parts = pc.split_pattern_regex(pc.ascii_lower(piece.column("text")), BETWEEN_TERMS)
            # numbers stand for strings until both groupings are done
            coded = {name: piece.column(name).dictionary_encode() for name in ("lang", "source")}
            coded["term"] = pc.list_flatten(parts).dictionary_encode()
            found = pa.table({"doc": pc.list_parent_indices(parts), "term": coded["term"].indices})
            found = found.filter(pc.not_equal(coded["term"].dictionary, "").take(found["term"]))
            by_doc = found.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
            own = {name: coded[name].indices.take(by_doc["doc"]) for name in ("lang", "source")}
            total = pa.table(own | {"term": by_doc["term"], "n": by_doc["count_all"]})
            total = total.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
            for batch in total.to_batches():
                strings = [coded[name].dictionary.take(batch.column(name)) for name in ("lang", "source", "term")]
                yield [*strings, batch.column("n_sum"), batch.column("n_count")]

    partial = map_batches(docs, count, "lang string, source string, term string, n bigint, docs bigint", rows=8192)
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10**9 * (count + 1) / (total + terms)), exactly.

    Long division, four digits and then five, keeps whole numbers of 64 bits large enough
    for languages of up to 90 trillion terms.
    """
    size = F.greatest(total + terms, F.lit(1).cast("bigint"))
    first = (count + 1) % size * 10_000
    digits = [F.call_function("div", part, size) for part in (count + 1, first, first % size * 100_000)]
    return 1 + digits[0] * _UNIT + digits[1] * 100_000 + digits[2]


def _compare(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergences of all sources of a language from one another over the terms of one shard."""
    names, absent = sources["source"].to_pylist(), sources["absent"].to_numpy()
    sums = np.zeros((len(names), len(names)), dtype=np.int64)
    if counts.num_rows:
        row = pc.index_in(counts["source"].combine_chunks(), sources["source"].combine_chunks()).to_numpy()
        term = counts["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(term, kind="stable")
        row, term, share = row[order], term[order], counts["share"].to_numpy()[order]
        step = max(SHARD_CELLS // len(names), 1)
        for first in range(0, int(term[-1]) + 1, step):
            size = min(step, int(term[-1]) + 1 - first)
            own = slice(*np.searchsorted(term, [first, first + size]))
            shares = np.repeat(absent[:, None], size, axis=1)
            shares[row[own], term[own] - first] = share[own]
            for at, of_source in enumerate(shares):
                sums[at] += ((of_source - shares) ** 2 // shares).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({
        "lang": pa.array([sources["lang"][0].as_py()] * len(one), "string"),
        "source": pa.array([names[at] for at in one], "string"),
        "item": pa.array([names[at] for at in other], "string"),
        "value": sums[one, other],
    })


def source_divergence(docs: DataFrame) -> DataFrame:
    """Audit the sources of ``docs`` (text, lang, source) within each language.

    Returns lang, source, part, item, value and rank.  In part ``pair`` the item is another
    source of the language and the value the chi-square divergence from it over all terms
    that at least three documents of the language hold.  In part ``term`` items are the up
    to 200 terms that the source uses most above their share in the language.  Nulls count
    as empty strings; a source without terms has pairs and no terms; no documents, no rows.
    Other columns are left out, and repeated rows are documents of their own.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    all_counts = materialize(count_terms(docs), name="term-counts")
    kept = (
        all_counts.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
        .where(F.col("docs") >= FEWEST_DOCS)
        .drop("docs")
    )
    kept = materialize(kept, name="kept-terms")
    counts = materialize(all_counts.join(kept, ["lang", "term"]).drop("docs"), name="kept-counts")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    ).na.fill(0)
    sources = materialize(sources, name="term-sources")
    shares = counts.join(sources, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )

    above = F.col("share") - F.col("lang_share")
    own_terms = shares.where(above > 0).select(
        "lang",
        "source",
        F.lit("term").alias("part"),
        F.col("term").alias("item"),
        F.call_function("div", above * above, F.col("lang_share")).alias("value"),
    )

    shards = 1 + counts.count() // SHARD_COUNTS
    absent = _share(F.lit(0).cast("bigint"), F.col("total"), F.col("terms")).alias("absent")
    by_shard = shares.select("lang", F.pmod(F.hash("term"), F.lit(shards)).cast("int").alias("shard"), "source", "term", "share")
    on_all_shards = sources.select("lang", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "source", absent)
    pairs = (
        by_shard.groupBy("lang", "shard")
        .cogroup(on_all_shards.groupBy("lang", "shard"))
        .applyInArrow(_compare, "lang string, source string, item string, value bigint")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        own_terms.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= MOST_TERMS)
        .unionByName(pairs.withColumn("rank", F.row_number().over(order)))
    )
