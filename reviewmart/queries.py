"""Entry points: one function per job, each taking ``(spark, input_dir)``.

``input_dir`` holds the raw inputs as Parquet tables (``log_reviews``,
``movie_review``, ``user_purchase``). Jobs that publish tables write them
below the cluster's shared folder (``spark.checkpoint.dir``), one folder per
job and input, and return what they published read back. Jobs that only
report return a lazy DataFrame. Raw logs are staged permissively here: malformed
documents are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import activity as A
from .plans import customers as CU
from .plans import dimensions as D
from .plans import facts, staging
from .plans import purchases as P
from .plans import quality as Q
from .plans import refresh as R
from .plans import layout as L
from .plans import mining as M
from .plans import models as ML
from .plans import predictions as PR
from .plans import sales as SA
from .plans import search as SE
from .plans import warehouse as W
from .sources import files
from .session import checkpoint, job_root, stored_secret


def _layout(spark: SparkSession, input_dir: str, job: str) -> L.WarehouseLayout:
    return L.WarehouseLayout(job_root(spark, input_dir, job))


def _raw(spark: SparkSession, input_dir: str) -> W.RawInputs:
    return W.read_raw_inputs(spark, input_dir)


# ---------------------------------------------------------------- staging


def stg_log_review(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the XML logs into the log staging table (malformed documents quarantined)."""
    layout = _layout(spark, input_dir, "stg_log_review")
    return staging.publish_logs(spark, _raw(spark, input_dir).logs, layout, strict=False)


def stg_movie_review(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag positive reviews and publish the review staging table."""
    layout = _layout(spark, input_dir, "stg_movie_review")
    return staging.publish_reviews(spark, _raw(spark, input_dir).reviews, layout)


def stg_user_purchase(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate purchases, export them as JSON lines, read back typed and publish."""
    layout = _layout(spark, input_dir, "stg_user_purchase")
    return staging.publish_purchases(spark, _raw(spark, input_dir).purchases, layout)


def purchase_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw purchase lines the typed load rejects, with the first broken rule."""
    return staging.purchase_quarantine(_raw(spark, input_dir).purchases)


def log_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw logs whose document or date cannot be used, with the first reason."""
    return staging.log_quarantine(staging.parse_logs(_raw(spark, input_dir).logs))


def review_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """The distinct lower-case token list of each review."""
    return staging.review_tokens(_raw(spark, input_dir).reviews)


def customer_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """All-time spend per customer over the valid purchase lines."""
    return facts.customer_spend(staging.stg_user_purchase(_raw(spark, input_dir).purchases))


def purchase_json_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged purchases written as JSON lines and read back in declared types."""
    layout = _layout(spark, input_dir, "purchase_json_export")
    valid = staging.stg_user_purchase(_raw(spark, input_dir).purchases)
    return staging.export_purchases_json(spark, valid, layout.path(L.STG_PURCHASE_JSON))


def staging_tables_register(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the three staging jobs, register their folders by name and count each name's rows."""
    layout = _layout(spark, input_dir, "staging_tables_register")
    raw = _raw(spark, input_dir)
    staging.publish_logs(spark, raw.logs, layout, strict=False)
    staging.publish_reviews(spark, raw.reviews, layout)
    staging.publish_purchases(spark, raw.purchases, layout)
    return W.register_staging_tables(spark, layout)


def log_staging_strict_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether log staging refuses malformed documents by default and then keeps the earlier table."""
    layout = _layout(spark, input_dir, "log_staging_strict_check")
    return staging.check_strict_staging(spark, _raw(spark, input_dir).logs, layout)


# ---------------------------------------------------------------- dimensions and fact


def _dimension(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    layout = _layout(spark, input_dir, f"dim_{name}")
    logs = staging.stg_log_review(_raw(spark, input_dir).logs)
    dim, _ = D.publish_dimension(spark, logs, D.DIMENSIONS[name], layout)
    return dim


def dim_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """Location dimension with West/East region."""
    return _dimension(spark, input_dir, "location")


def dim_browser(spark: SparkSession, input_dir: str) -> DataFrame:
    """Browser dimension (the browser is a copy of the operating system)."""
    return _dimension(spark, input_dir, "browser")


def dim_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Date dimension with day, month, year and quarter."""
    return _dimension(spark, input_dir, "date")


def dim_devices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Device dimension."""
    return _dimension(spark, input_dir, "devices")


def dim_os(spark: SparkSession, input_dir: str) -> DataFrame:
    """Operating-system dimension."""
    return _dimension(spark, input_dir, "os")


def dimension_tables_publish(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the five dimensions by name after log staging alone; return what a reader of the names sees."""
    layout = _layout(spark, input_dir, "dimension_tables_publish")
    D.publish_dimensions(spark, staging.publish_logs(spark, _raw(spark, input_dir).logs, layout, strict=False), layout)
    return D.dimension_rows(spark)


def _refresh(spark: SparkSession, input_dir: str, job: str) -> W.BuiltWarehouse:
    return W.refresh_warehouse(spark, _raw(spark, input_dir), _layout(spark, input_dir, job), strict_logs=False)


def fact_movie_analytics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the dimensions and the fact table from the raw inputs; return the fact.

    The parsed logs are published once (both the dimensions and the fact read
    them); reviews and purchases are staged on the fly, since the fact needs
    only their flags and per-customer totals.
    """
    layout = _layout(spark, input_dir, "fact_movie_analytics")
    raw = _raw(spark, input_dir)
    logs = staging.publish_logs(spark, raw.logs, layout, strict=False)
    reviews = staging.stg_movie_review(raw.reviews)
    purchases = staging.stg_user_purchase(raw.purchases)
    return W.build_dimensions_and_fact(spark, logs, reviews, purchases, layout).fact


def warehouse_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild all nine tables and report each table's row count."""
    _refresh(spark, input_dir, "warehouse_refresh")
    return W.table_row_counts(spark, W.WAREHOUSE_TABLES)


def fact_invariants_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the warehouse and check the invariants its tables must keep."""
    built = _refresh(spark, input_dir, "fact_invariants_check")
    return W.invariant_checks(built.dims, built.fact, built.logs, built.reviews)


def _lazy_dimensions(logs: DataFrame) -> facts.DimensionSet:
    return D.build_dimensions(logs)


def review_log_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each log with each of its reviews, the dimension keys and the reviewer's spend."""
    raw = _raw(spark, input_dir)
    logs = checkpoint(staging.stg_log_review(raw.logs))
    reviews = staging.stg_movie_review(raw.reviews)
    spend = facts.customer_spend(staging.stg_user_purchase(raw.purchases))
    return facts.review_log_detail(logs, reviews, spend, _lazy_dimensions(logs))


def review_log_shared_copy(spark: SparkSession, input_dir: str, secret: str | None = None) -> DataFrame:
    """The joined logs and reviews with tokens in place of private values, for analysts.

    Without a ``secret`` the one stored in the shared folder is used, so later copies join to earlier ones.
    """
    return facts.shared_copy(checkpoint(_staged_logs(spark, input_dir)), _staged_reviews(spark, input_dir), secret or stored_secret(spark))


def customer_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """One profile per customer: shop, club, reviews, critiques and usual location."""
    orders, critiques = (files.read_table(spark, input_dir, name) for name in ("club_order", "movie_critique"))
    return CU.customer_profile(
        _staged_purchases(spark, input_dir), orders, _staged_reviews(spark, input_dir), critiques, _staged_logs(spark, input_dir)
    )


# ---------------------------------------------------------------- shared inputs


def _staged_purchases(spark: SparkSession, input_dir: str) -> DataFrame:
    return staging.stg_user_purchase(_raw(spark, input_dir).purchases)


def _staged_logs(spark: SparkSession, input_dir: str) -> DataFrame:
    return staging.stg_log_review(_raw(spark, input_dir).logs)


def _staged_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    return staging.stg_movie_review(_raw(spark, input_dir).reviews)


# ---------------------------------------------------------------- purchase analytics


def invoice_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """One summary row per invoice."""
    return P.invoice_totals(_staged_purchases(spark, input_dir))


def monthly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Net, gross and cancelled revenue per month and country."""
    return P.monthly_revenue(_staged_purchases(spark, input_dir))


def country_customer_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customers, invoices, guest lines and net revenue per country."""
    return P.country_customer_summary(_staged_purchases(spark, input_dir))


def top_customers_by_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """The hundred customers with the highest all-time spend."""
    return P.top_customers_by_spend(facts.customer_spend(_staged_purchases(spark, input_dir)))


def top_products_by_quantity(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twenty products with the most net units."""
    return P.top_products_by_quantity(_staged_purchases(spark, input_dir))


def product_cancellation_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Units sold and cancelled per product."""
    return P.product_cancellation_rates(_staged_purchases(spark, input_dir))


def customer_rfm(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return P.customer_rfm(_staged_purchases(spark, input_dir))


def customer_purchase_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days between each customer's consecutive invoices."""
    return P.customer_purchase_gaps(_staged_purchases(spark, input_dir))


def product_price_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days on which a product's lowest price changed."""
    return P.product_price_changes(_staged_purchases(spark, input_dir))


def customer_monthly_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly retention of first-purchase cohorts."""
    return P.customer_monthly_cohorts(_staged_purchases(spark, input_dir))


def stock_code_description_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Product codes sold under several descriptions."""
    return P.stock_code_description_conflicts(_staged_purchases(spark, input_dir))


def hourly_purchase_pattern(spark: SparkSession, input_dir: str) -> DataFrame:
    """Invoices, lines and net amount per weekday and hour."""
    return P.hourly_purchase_pattern(_staged_purchases(spark, input_dir))


def cancellation_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each cancelled line with the customer's latest earlier sale of the same product."""
    return P.cancellation_matches(_staged_purchases(spark, input_dir))


def sales_star_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the sales star; return its fact rows with the attributes they point to."""
    return SA.build_sales_star(spark, _staged_purchases(spark, input_dir), _layout(spark, input_dir, "sales_star_build"))


# ---------------------------------------------------------------- data quality


def duplicate_log_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Review ids logged more than once."""
    return Q.duplicate_log_ids(_raw(spark, input_dir).logs)


def duplicate_purchase_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw purchase lines occurring more than once."""
    return Q.duplicate_purchase_lines(_raw(spark, input_dir).purchases)


def duplicate_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Review ids shared by several review rows."""
    return Q.duplicate_reviews(_raw(spark, input_dir).reviews)


def orphan_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reviews no log refers to."""
    return Q.orphan_reviews(_staged_reviews(spark, input_dir), _staged_logs(spark, input_dir))


def logs_without_review(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per log date, logs without any review."""
    return Q.logs_without_review(_staged_logs(spark, input_dir), _staged_reviews(spark, input_dir))


def reviewers_without_purchases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reviewers with no staged purchase."""
    return Q.reviewers_without_purchases(_raw(spark, input_dir).reviews, _staged_purchases(spark, input_dir))


def purchase_validation_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw purchase lines breaking each data-quality rule."""
    return Q.purchase_validation_report(_raw(spark, input_dir).purchases)


def log_field_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """NULLs, distinct and padded values of each staged log field."""
    return Q.log_field_profile(_staged_logs(spark, input_dir))


def review_text_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Review text statistics per positive flag."""
    return Q.review_text_profile(_raw(spark, input_dir).reviews)


def late_logs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Logs dated well before logs with smaller ids."""
    return Q.late_logs(_staged_logs(spark, input_dir))


# ---------------------------------------------------------------- review and log activity


def daily_reviews_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Logs, reviews and positive reviews per log date and region."""
    return A.daily_reviews_by_region(_staged_logs(spark, input_dir), _staged_reviews(spark, input_dir))


def positive_rate_by_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """Positive share of logged reviews per location."""
    return A.positive_rate_by_location(_staged_logs(spark, input_dir), _staged_reviews(spark, input_dir))


def positive_rate_by_device_os(spark: SparkSession, input_dir: str) -> DataFrame:
    """Positive share of logged reviews per device and OS."""
    return A.positive_rate_by_device_os(_staged_logs(spark, input_dir), _staged_reviews(spark, input_dir))


def monthly_review_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Logged reviews, positive reviews and reviewers per month."""
    return A.monthly_review_trend(_staged_logs(spark, input_dir), _staged_reviews(spark, input_dir))


def top_locations_by_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten locations with the most logged reviews."""
    return A.top_locations_by_reviews(_staged_logs(spark, input_dir), _staged_reviews(spark, input_dir))


def review_running_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily and running review counts per location."""
    return A.review_running_totals(_staged_logs(spark, input_dir), _staged_reviews(spark, input_dir))


def reviewer_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reviews, positives, logged reviews and log date span per reviewer."""
    return A.reviewer_activity(_staged_reviews(spark, input_dir), _staged_logs(spark, input_dir))


def reviewer_spend_vs_sentiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Positive share of reviews per band of reviewer spend."""
    return A.reviewer_spend_vs_sentiment(
        _staged_reviews(spark, input_dir), facts.customer_spend(_staged_purchases(spark, input_dir))
    )


def ip_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Logs, locations and active days per IP address."""
    return A.ip_activity(_staged_logs(spark, input_dir))


def device_share_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each device's share of the month's logs."""
    return A.device_share_by_month(_staged_logs(spark, input_dir))


def positive_word_hits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reviews containing each positive word."""
    return A.positive_word_hits(_raw(spark, input_dir).reviews)


def review_word_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Occurrences and reviews of every word."""
    return A.review_word_counts(_raw(spark, input_dir).reviews)


def review_aspect_sentiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reviews that mention each aspect of a movie, and how many of those are positive."""
    return A.review_aspect_sentiment(_raw(spark, input_dir).reviews)


def critique_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten critiques that fit each search best."""
    return SE.critique_search(files.read_table(spark, input_dir, "movie_critique"))


# ---------------------------------------------------------------- estimates


# ---------------------------------------------------------------- mining and linkage


def basket_item_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """The hundred product pairs bought together most often."""
    return M.basket_item_pairs(_staged_purchases(spark, input_dir))


def frequent_itemsets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Product sets in at least 1% of invoices."""
    return M.frequent_itemsets(_staged_purchases(spark, input_dir))


def association_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Product association rules with confidence and lift."""
    return M.association_rules(_staged_purchases(spark, input_dir))


def shared_phone_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reviewers linked through shared phone numbers."""
    return M.shared_phone_clusters(_staged_logs(spark, input_dir), _staged_reviews(spark, input_dir))


# ---------------------------------------------------------------- models


def review_sentiment_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Held-out reviews scored by a text classifier trained on the others."""
    return ML.review_sentiment_classifier(_raw(spark, input_dir).reviews)


def customer_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Four behaviour segments of known customers by k-means on RFM features."""
    return ML.customer_segments(P.customer_rfm(_staged_purchases(spark, input_dir)))


def product_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ten unbought products per customer from implicit-feedback ALS."""
    return ML.product_recommendations(_staged_purchases(spark, input_dir))


def product_recommendations_holdout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ten new products per club customer, with hits in the held-out last order."""
    return PR.product_recommendations_holdout(files.read_table(spark, input_dir, "club_order"))


def customer_return_prediction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Probability that each customer buys again within ninety days, and whether they did."""
    return PR.customer_return_prediction(_staged_purchases(spark, input_dir))


def review_topics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Topic mixture of each review from LDA."""
    return ML.review_topics(_raw(spark, input_dir).reviews)


def review_topics_stable(spark: SparkSession, input_dir: str) -> DataFrame:
    """Topic mixture of each critique, the same on every run."""
    return ML.review_topics_stable(files.read_table(spark, input_dir, "movie_critique"))


def monthly_revenue_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Next months' net revenue per country from a linear trend."""
    return ML.monthly_revenue_forecast(_staged_purchases(spark, input_dir))


def fact_rollup_region_device(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact measures rolled up by region and device, with region subtotals and a grand total."""
    raw = _raw(spark, input_dir)
    logs = staging.stg_log_review(raw.logs)
    reviews = staging.stg_movie_review(raw.reviews)
    spend = facts.customer_spend(staging.stg_user_purchase(raw.purchases))
    dims = _lazy_dimensions(logs)
    return R.fact_rollup_region_device(facts.fact_measures(logs, reviews, spend, dims), dims)


def review_topic_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """The leading words of each review topic."""
    return ML.review_topic_terms(_raw(spark, input_dir).reviews)


def region_monthly_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Logged reviews, positive share and reviewers' spend per month and region, from the fact."""
    raw = _raw(spark, input_dir)
    logs = staging.stg_log_review(raw.logs)
    reviews = staging.stg_movie_review(raw.reviews)
    spend = facts.customer_spend(staging.stg_user_purchase(raw.purchases))
    dims = _lazy_dimensions(logs)
    return R.region_monthly_summary(facts.fact_measures(logs, reviews, spend, dims), dims)
