"""One job per named analysis.

Each job takes a ``SparkSession`` and the folder holding the store's Parquet
tables (``pos_lines``, ``pos_export``, ``departments``), reads what it needs and
returns the result as a DataFrame.  Parameters are the analysts' defaults and
can be changed by calling the ``plans`` functions directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grocerlens.functions import is_item_sale
from grocerlens.operators.sampling import with_source_row
from grocerlens.plans import (
    baskets,
    catalog,
    departments,
    exemplars,
    explore,
    exports,
    lapse,
    merging,
    profiles,
    receipt_table,
    receipts,
    recommendations,
    refunds,
    sales,
    segments,
    trends,
)
from grocerlens.sources.transactions import scan_transactions, sql_query as run_sql
from grocerlens.sources.unknown_export import read_unknown_exports as read_unknown
from grocerlens.streaming import owner_monthly, till_ingest
from grocerlens.workspace import materialize, new_output_dir, one_table, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_lines")


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.prepare_transactions(_lines(spark, tables_dir))


def _transactions_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/pos_lines.parquet"


# --- preparation and first looks -------------------------------------------


def prepare_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prepared register lines (parsed time, sale flag) and return them."""
    out = f"{new_output_dir(spark, 'prepared')}/prepared_transactions"
    _prepared(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sample_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.sample_transactions(with_source_row(_lines(spark, tables_dir)))


def transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.transaction_count(_lines(spark, tables_dir))


def owner_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.owner_count(_lines(spark, tables_dir))


def records_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.records_per_owner(_lines(spark, tables_dir))


def time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.time_range(_prepared(spark, tables_dir))


def search_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.search_products(with_source_row(_lines(spark, tables_dir)))


def owner_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.owner_lookup(_prepared(spark, tables_dir))


def earliest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.earliest_transactions(_prepared(spark, tables_dir))


def large_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.large_item_sales(_prepared(spark, tables_dir))


def transaction_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.transaction_timeline(_prepared(spark, tables_dir))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the product table, one clean name and department for each code, and return it."""
    return materialize(catalog.product_catalog(_lines(spark, tables_dir)), spark, "product-catalog")


# --- sales reports -----------------------------------------------------------


def owner_sales_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.owner_sales_sample(_prepared(spark, tables_dir))


def owner_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.owner_monthly_sales(_prepared(spark, tables_dir))


def owner_sales_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.owner_sales_chart(_prepared(spark, tables_dir))


def department_month_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.department_month_owners(_prepared(spark, tables_dir))


def department_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.department_sales(_prepared(spark, tables_dir))


def department_sales_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    departments = read_table(spark, tables_dir, "departments")
    return sales.department_sales_named(_prepared(spark, tables_dir), departments)


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_items(_prepared(spark, tables_dir))


def department_owner_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.department_owner_sales(_prepared(spark, tables_dir))


def owner_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.owner_features(_prepared(spark, tables_dir))


def department_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's share of the item sales of each calendar month."""
    return trends.department_share_by_month(_prepared(spark, tables_dir))


def owner_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's change in item sales from one month with sales to the next."""
    return trends.owner_monthly_trend_from_prepared(_prepared(spark, tables_dir))


def owner_lapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners with no item sale in the last three months of the data, for win-back lists."""
    return trends.owner_lapse_from_prepared(_prepared(spark, tables_dir))


# --- the transaction table as a database source -----------------------------


def db_transactions_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole transaction table through the parallel scan (no condition)."""
    return scan_transactions(spark, _transactions_path(tables_dir))


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An analyst's SQL over the transaction table: lines and amount by line type."""
    text = (
        "SELECT trans_type, COUNT(*) AS n_lines, SUM(total) AS total "
        "FROM transactions GROUP BY trans_type"
    )
    return run_sql(spark, _transactions_path(tables_dir), text)


def db_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_sql(spark, _transactions_path(tables_dir), "SELECT COUNT(*) AS n FROM transactions")


def db_owner_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_sql(
        spark,
        _transactions_path(tables_dir),
        "SELECT COUNT(DISTINCT card_no) AS n_owners FROM transactions",
    )


def _db_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.prepare_transactions(scan_transactions(spark, _transactions_path(tables_dir)))


def db_owner_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.owner_sales(_db_prepared(spark, tables_dir))


def db_owner_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.owner_daily_sales(_db_prepared(spark, tables_dir))


def db_owner_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_from_daily(sales.owner_daily_sales(_db_prepared(spark, tables_dir)))


def db_department_top_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    scan = scan_transactions(
        spark, _transactions_path(tables_dir), where=f"department = {sales.CHEESE_DEPARTMENT}"
    )
    return sales.top_owners(sales.prepare_transactions(scan), n=20)


def db_top_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    scan = scan_transactions(
        spark,
        _transactions_path(tables_dir),
        columns=["card_no", "total", "description"],
        where=is_item_sale(),
    )
    return scan.orderBy(scan["total"].desc()).limit(6)


# --- ranks and profiles -------------------------------------------------------


def department_owner_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return departments.department_owner_ranks(sales.department_owner_sales(_prepared(spark, tables_dir)))


def department_rank_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return departments.rank_profile_from_prepared(_prepared(spark, tables_dir))


def owner_monthly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.owner_monthly_profile(sales.owner_monthly_sales(_prepared(spark, tables_dir)))


def owner_monthly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.owner_monthly_extremes(sales.owner_monthly_sales(_prepared(spark, tables_dir)))


def owner_monthly_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.owner_monthly_frequencies(sales.owner_monthly_sales(_prepared(spark, tables_dir)))


def db_owner_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.owner_sales_profile(sales.owner_sales(_db_prepared(spark, tables_dir)))


def db_owner_sales_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.owner_sales_extremes(sales.owner_sales(_db_prepared(spark, tables_dir)))


# --- baskets and association rules -----------------------------------------------


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = _prepared(spark, tables_dir)
    return baskets.owner_item_pairs(prepared, sales.top_items(prepared))


def owner_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir)


def owner_item_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.owner_item_matrix(_pairs(spark, tables_dir))


def owner_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.owner_baskets(_pairs(spark, tables_dir))


def popular_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty items held in the most owner baskets, counted from the owner-item pairs."""
    return baskets.popular_items_from_pairs(_pairs(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_itemsets(_pairs(spark, tables_dir))


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(baskets.basket_rules(_pairs(spark, tables_dir)), name="rules")


def basket_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rules(spark, tables_dir)


def rule_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.rule_count(_rules(spark, tables_dir))


def rules_by_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.top_rules(_rules(spark, tables_dir), "confidence")


def rules_by_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.top_rules(_rules(spark, tables_dir), "lift")


def receipt_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rules over single receipts (till, receipt number and day)."""
    prepared = _prepared(spark, tables_dir)
    pairs = receipts.receipt_item_pairs(prepared, sales.top_items(prepared))
    return materialize(receipts.receipt_rules(pairs), name="receipt-rules")


def receipt_rules_by_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten receipt rules with the highest lift, in readable form."""
    return baskets.top_rules(receipt_rules(spark, tables_dir), "lift")


def owner_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popular items that each owner has never bought but that the basket rules lead to."""
    pairs = materialize(_pairs(spark, tables_dir), spark, "basket-pairs")
    rules = materialize(baskets.basket_rules(pairs), spark, "rules")
    return recommendations.recommend_items(baskets.owner_baskets(pairs), rules)


# --- till export files ---------------------------------------------------------


def _ingest(spark: SparkSession, tables_dir: str, name: str) -> exports.IngestResult:
    raw = read_table(spark, tables_dir, "pos_export")
    return exports.ingest_till_exports(raw, new_output_dir(spark, name))


def ingest_till_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the export files; quarantine and counts are written beside them."""
    return _ingest(spark, tables_dir, "ingest").typed


def merge_till_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the transaction table with the exported lines that it lacks, and return it."""
    exported = _ingest(spark, tables_dir, "merge").typed
    return materialize(merging.merge_exported_lines(_lines(spark, tables_dir), exported), spark, "merged-transactions")


def export_owner_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = _ingest(spark, tables_dir, "export-monthly")
    return exports.export_owner_monthly_sales(result.typed, result.path)


def export_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.export_top_items(_ingest(spark, tables_dir, "export-items").typed)


def export_vocabulary_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = _ingest(spark, tables_dir, "export-vocabulary").typed
    return exports.export_vocabulary_pairs(typed, _lines(spark, tables_dir))


# --- segmentation ---------------------------------------------------------------


def _spend_segments(spark: SparkSession, tables_dir: str):
    features = materialize(sales.owner_features(_prepared(spark, tables_dir)), name="owner-features")
    return features, segments.spend_segments(features)


def _profile_segments(spark: SparkSession, tables_dir: str):
    profile = materialize(departments.rank_profile_from_prepared(_prepared(spark, tables_dir)), name="rank-profile")
    return profile, segments.profile_segments(profile)


def spend_segment_medoids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.spend_segment_medoids(_spend_segments(spark, tables_dir)[1])


def spend_segment_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _spend_segments(spark, tables_dir)[1].assignments


def spend_segment_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, result = _spend_segments(spark, tables_dir)
    return segments.segment_members(features, result)


def profile_segment_medoids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile_segments(spark, tables_dir)[1].medoids


def profile_segment_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile_segments(spark, tables_dir)[1].assignments


def segment_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners' positions on each pair of spend features, with their cluster and its medoid."""
    features, result = _spend_segments(spark, tables_dir)
    return segments.segment_chart(features, result)


def owner_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many owners of each first month still buy in the months after it."""
    return trends.owner_retention(sales.owner_monthly_sales(_prepared(spark, tables_dir)))


def read_unknown_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the export files as a typed table, taking columns and types from the files; return the types found."""
    return read_unknown(read_table(spark, tables_dir, "pos_export")).columns


# --- receipts, refunds and lapsing owners -------------------------------------------


def receipts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one row per receipt with its amounts, counting repeated receipts once."""
    return materialize(receipt_table.receipt_table(_prepared(spark, tables_dir)), spark, "receipts")


def patronage_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's part of the refund for 2016."""
    return refunds.patronage_refunds(owner_monthly_sales(spark, tables_dir))


def lapse_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's probability of staying away in the latest three months, beside what they did."""
    return lapse.lapse_risk(_prepared(spark, tables_dir))


# --- streaming ---------------------------------------------------------------------


def streaming_till_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the export ingest stream over the available files, then return the typed rows."""
    out = new_output_dir(spark, "stream-ingest")
    query = till_ingest.start_till_ingest_stream(
        spark, one_table(tables_dir, "pos_export"), f"{out}/tables", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return till_ingest.ingested_lines(spark, f"{out}/tables")


def streaming_owner_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monthly sales stream over the available files, then return the current table."""
    out = new_output_dir(spark, "stream-monthly")
    query = owner_monthly.start_owner_monthly_stream(
        spark, one_table(tables_dir, "pos_lines"), f"{out}/tables", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return owner_monthly.current_owner_monthly(spark, f"{out}/tables")


def till_export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that could not be read, with file, line number and text, for follow-up."""
    return _ingest(spark, tables_dir, "ingest-quarantine").quarantine


def till_export_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many export lines were read, quarantined and skipped (headers and blank lines)."""
    return _ingest(spark, tables_dir, "ingest-counts").counts


# --- owners alike and exemplars -------------------------------------------------


def similar_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exemplars.similar_owners(department_rank_profile(spark, tables_dir))


def spend_exemplars(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = exemplars.spend_clusters(owner_features(spark, tables_dir))
    return exemplars.exemplars(found.clusters, segments.SPEND_FEATURES)


def spend_exemplar_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = exemplars.spend_clusters(owner_features(spark, tables_dir))
    return exemplars.members(found.clusters, segments.SPEND_FEATURES)


def spend_exemplar_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exemplars.spend_clusters(owner_features(spark, tables_dir)).summary


def spend_exemplar_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exemplars.spend_clusters(owner_features(spark, tables_dir)).trace


def spend_cluster_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = exemplars.spend_clusters(owner_features(spark, tables_dir))
    return exemplars.cluster_chart(found.clusters, segments.SPEND_FEATURES, segments.SPEND_FEATURES)


def profile_exemplars(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = exemplars.profile_clusters(department_rank_profile(spark, tables_dir))
    return exemplars.exemplars(found.clusters, segments.PROFILE_FEATURES)


def profile_exemplar_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exemplars.profile_clusters(department_rank_profile(spark, tables_dir)).trace


def profile_cluster_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = exemplars.profile_clusters(department_rank_profile(spark, tables_dir))
    return exemplars.cluster_chart(found.clusters, segments.PROFILE_FEATURES, exemplars.CHARTED)
