"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

Jobs that build a bronze, silver or gold table store it under its name below the shared folder,
where the next run replaces it, and return the table as read back (see ``tables``); the others
return the lazy plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.config import join_path, new_run_dir, stage
from orderlens.functions import json as J
from orderlens.operators import asof, baskets, facts, models, reports, responses, sketches
from orderlens.operators import customers as C
from orderlens.operators import quality as Q
from orderlens.operators import weather as W
from orderlens.sources import csvfiles, http, sinks, untyped_csv
from orderlens.plans.history import CustomerHistory
from orderlens.plans.incremental import IncrementalOrderLoad
from orderlens.plans.layers import Layers, table_root, tables
from orderlens.sources.raw import open_raw
from orderlens.plans.refresh import NoWeatherReadings, run_refresh
from orderlens.sources.store import TableExists, open_store


def _store(spark: SparkSession, purpose: str):
    return open_store(spark, new_run_dir(spark, purpose))


# --- bronze and silver ------------------------------------------------------------------------

def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Land the customer pages as one flat current record per customer (key: id)."""
    store = tables(spark, folder)
    store.write(Layers.open(spark, folder).customers, schemas.BRONZE_CUSTOMERS, keys=["id"])
    return store.read(schemas.BRONZE_CUSTOMERS)


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Land the order lines unchanged, customer_id first."""
    store = tables(spark, folder)
    store.write(Layers.open(spark, folder).orders, schemas.BRONZE_ORDERS, keys=["customer_id"])
    return store.read(schemas.BRONZE_ORDERS)


def bronze_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Land one current weather reading per customer; the raw responses stay as they are."""
    layers = Layers.open(spark, folder)
    if W.readings(layers.raw.weather_responses).limit(1).count() == 0:
        raise NoWeatherReadings("no weather lookup succeeded; nothing was overwritten")
    store = tables(spark, folder)
    store.write(layers.weather, schemas.BRONZE_WEATHER, keys=["customer_id"])
    return store.read(schemas.BRONZE_WEATHER)


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the sales fact table (customer_id, product_id first)."""
    store = tables(spark, folder)
    Layers.open(spark, folder).store_silver()
    return store.read(schemas.SILVER_SALES)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all eleven tables, replacing the previous ones, and report their row counts."""
    return run_refresh(spark, folder, table_root(spark, folder))


# --- the seven gold reports (stored) ----------------------------------------------------------

def _gold(spark: SparkSession, folder: str, report: str) -> DataFrame:
    store = tables(spark, folder)
    table = schemas.GOLD_TABLES[report]
    built = reports.GOLD_REPORTS[report](Layers.open(spark, folder).silver)
    store.write(built, table, keys=reports.GOLD_KEYS.get(report, ()))
    return reports.ordered(report, store.read(table))


def total_sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "total_sales_by_customer")


def avg_order_quantity_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "avg_order_quantity_per_product")


def top_selling_products(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "top_selling_products")


def top_selling_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "top_selling_customers")


def sales_trends_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "sales_trends_monthly")


def sales_trends_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "sales_trends_quarterly")


def sales_per_weather_condition(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "sales_per_weather_condition")


# --- further reports over silver --------------------------------------------------------------

def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_totals(Layers.open(spark, folder).silver)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_summary(Layers.open(spark, folder).silver)


def top_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_per_month(Layers.open(spark, folder).silver)


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_by_revenue(Layers.open(spark, folder).silver)


def product_units_rank(spark: SparkSession, folder: str) -> DataFrame:
    silver = Layers.open(spark, folder).silver
    return reports.product_units_rank(reports.top_selling_products(silver))


def monthly_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    silver = Layers.open(spark, folder).silver
    return reports.monthly_sales_growth(reports.sales_trends_monthly(silver))


def sales_rollup_year_quarter_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_rollup_year_quarter_month(Layers.open(spark, folder).silver)


def sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.open(spark, folder)
    return reports.sales_by_city(layers.silver, layers.customers)


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_weekday(Layers.open(spark, folder).silver)


def sales_by_temperature_band(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_temperature_band(Layers.open(spark, folder).silver)


def sales_per_weather_main(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.open(spark, folder)
    return reports.sales_per_weather_main(layers.silver, layers.weather)


def sales_per_weather_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean line amount per weather description in force on each order day (as-of join)."""
    layers = Layers.open(spark, folder)
    return asof.sales_per_weather_at_order_time(
        layers.raw.order_lines, layers.customers, W.readings(layers.raw.weather_responses))


def weekly_sales_windows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_sales_windows(Layers.open(spark, folder).silver)


def product_sales_pivot_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_sales_pivot_by_quarter(Layers.open(spark, folder).silver)


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_gaps(Layers.open(spark, folder).silver)


def customer_cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cumulative_revenue(Layers.open(spark, folder).silver)


def rolling_30day_customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_30day_customer_revenue(Layers.open(spark, folder).silver)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohort_retention(Layers.open(spark, folder).silver)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    silver = Layers.open(spark, folder).silver
    return reports.customer_rfm_scores(reports.customer_order_summary(silver))


def gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    silver = Layers.open(spark, folder).silver
    return reports.gold_reconciliation(
        silver, reports.sales_trends_monthly(silver), reports.sales_trends_quarterly(silver),
        reports.total_sales_by_customer(silver), reports.top_selling_customers(silver),
        reports.top_selling_products(silver))


# --- customer feed ----------------------------------------------------------------------------

def customer_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return C.feed_records(Layers.open(spark, folder).raw.customer_pages)


def customer_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the pages saved since the last call into the stored history, and return it."""
    history = CustomerHistory(tables(spark, folder))
    history.merge(open_raw(spark, folder).customer_pages)
    return C.scd2_history(history.versions())


def customer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return C.change_log(C.scd2_versions(Layers.open(spark, folder).raw.customer_pages))


def duplicate_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    return C.duplicate_emails(Layers.open(spark, folder).customers)


def customer_geo_validation(spark: SparkSession, folder: str) -> DataFrame:
    return C.geo_validation(Layers.open(spark, folder).customers)


def customer_crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return C.crawl_coverage(Layers.open(spark, folder).raw.customer_pages)


# --- weather lookups --------------------------------------------------------------------------

def weather_response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return W.outcome_report(Layers.open(spark, folder).raw.weather_responses)


def weather_request_urls(spark: SparkSession, folder: str) -> DataFrame:
    return W.request_urls(Layers.open(spark, folder).customers)


# --- join audits ------------------------------------------------------------------------------

def failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.open(spark, folder)
    return facts.failed_lookups(layers.raw.order_lines, layers.customers,
                                layers.raw.weather_responses, layers.weather)


def orders_without_customer(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.open(spark, folder)
    return facts.orders_without_customer(layers.raw.order_lines, layers.customers)


def silver_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.open(spark, folder)
    return facts.drop_audit(layers.raw.order_lines, layers.customers, layers.weather)


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.open(spark, folder)
    return facts.customers_without_orders(layers.raw.order_lines, layers.customers)


# --- order-line quality -----------------------------------------------------------------------

def order_date_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Unparseable order dates with their problem; the affected lines go to a quarantine table."""
    lines = Layers.open(spark, folder).raw.order_lines
    store = _store(spark, "order-date-audit")
    store.write(Q.bad_date_lines(lines), "quarantine_order_dates")
    return Q.order_date_parse_audit(lines)


def order_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-by-rule counts; the failing lines with their rules go to a quarantine table."""
    lines = Layers.open(spark, folder).raw.order_lines
    store = _store(spark, "order-line-validation")
    store.write(Q.broken_rules(lines), "quarantine_order_lines")
    return Q.order_line_validation(lines)


def duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_order_lines(Layers.open(spark, folder).raw.order_lines)


def order_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return Q.order_line_dedup(Layers.open(spark, folder).raw.order_lines)


def repeated_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return Q.repeated_order_ids(Layers.open(spark, folder).raw.order_lines)


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.data_quality_profile(Layers.open(spark, folder).raw.order_lines)


def product_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    return Q.product_price_stats(Layers.open(spark, folder).raw.order_lines)


def price_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return Q.price_anomalies(Layers.open(spark, folder).raw.order_lines)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_arrival_profile(Layers.open(spark, folder).raw.order_lines)


# --- order CSV drop files ---------------------------------------------------------------------

def order_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Good lines of the drop files, appended to the bronze order table; rejects quarantined.

    A ledger of file names keeps a rerun from loading a file again. Returns the good lines of all
    files loaded so far.
    """
    load = IncrementalOrderLoad(spark, join_path(table_root(spark, folder), "order_files"))
    raw = Layers.open(spark, folder).raw
    load.start(raw.order_lines)
    load.load(raw.order_csv_lines)
    return load.appended()


def order_csv_folder_load(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the order CSV files at and below ``folder`` into table ``bronze_orders`` under ``root``.

    The good lines of all files replace the table; rejected ones go to ``order_file_quarantine``.
    """
    store = open_store(spark, root)
    lines = csvfiles.number_lines(stage(csvfiles.read_lines(spark, folder), "csv-lines"))
    classified = stage(csvfiles.classify_lines(lines), "csv-classified")
    store.write(csvfiles.rejected(classified), "order_file_quarantine")
    store.write(classified.where(F.col("status") == "good").select(*schemas.ORDER_COLUMNS),
                schemas.BRONZE_ORDERS, keys=["customer_id"])
    return store.read(schemas.BRONZE_ORDERS)


def unknown_csv_load(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the CSV files at and below ``folder``, whatever their columns, into table ``csv_rows`` under
    ``root``; rejected lines go to ``csv_quarantine``. Returns what the columns are.

    Column names that differ in case only are different columns. Such a table is stored too, but using one
    of them takes a session with ``spark.sql.caseSensitive``.
    """
    store, read = open_store(spark, root), untyped_csv.read_untyped(spark, folder)
    columns = stage(untyped_csv.column_types(read), "csv-columns")
    types = [(r["column_name"], r["data_type"]) for r in columns.orderBy("column_name").collect()]
    store.write(untyped_csv.rejected(read), "csv_quarantine")
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        if types:
            store.write(untyped_csv.typed_rows(read, types), "csv_rows")
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
    return columns


def database_orders_import(spark: SparkSession, source: sinks.JdbcTarget, table: str, root: str,
                           parts: int = 8, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Land an order table of a relational database as table ``bronze_orders`` under ``root``.

    The table is read over ``parts`` connections, each taking a range of ``order_id``.
    """
    store = open_store(spark, root)
    orders = source.read_in_parts(spark, table, "order_id", parts, bounds)
    store.write(orders.select(*schemas.ORDER_COLUMNS), schemas.BRONZE_ORDERS, keys=["customer_id"])
    return store.read(schemas.BRONZE_ORDERS)


def order_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected non-empty data lines of the drop files, stored as a quarantine table."""
    store = _store(spark, "order-file-quarantine")
    store.write(csvfiles.quarantine(Layers.open(spark, folder).raw.order_csv_lines),
                  "order_file_quarantine")
    return store.read("order_file_quarantine")


# --- baskets, sketches and models -------------------------------------------------------------

def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_pair_affinity(Layers.open(spark, folder).silver)


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_product_sets(Layers.open(spark, folder).silver)


def approx_distinct_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_customers_per_month(Layers.open(spark, folder).raw.order_lines)


def approx_line_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_line_amount_quantiles(Layers.open(spark, folder).raw.order_lines)


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_heavy_hitter_products(Layers.open(spark, folder).raw.order_lines)


def sales_weather_regression(spark: SparkSession, folder: str) -> DataFrame:
    return models.sales_weather_regression(Layers.open(spark, folder).silver)


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_segments_kmeans(Layers.open(spark, folder).silver)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return models.product_recommendations(Layers.open(spark, folder).silver)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.product_demand_forecast(Layers.open(spark, folder).silver)


# --- schema drift of the API answers ----------------------------------------------------------

def flatten_weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.flatten_weather_responses(Layers.open(spark, folder).raw.weather_responses)


def response_schema_union(spark: SparkSession, folder: str) -> DataFrame:
    raw = Layers.open(spark, folder).raw
    return responses.response_schema_union(raw.customer_pages, raw.weather_responses)


def column_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    raw = Layers.open(spark, folder).raw
    return responses.column_name_collisions(
        responses.response_schema_union(raw.customer_pages, raw.weather_responses))


# --- sinks and SQL ----------------------------------------------------------------------------

def table_write_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer written in replace mode, then append mode; fail mode must refuse."""
    store = _store(spark, "write-modes")
    report = reports.total_sales_by_customer(Layers.open(spark, folder).silver)
    name = "total_sales_by_customer"
    store.write(report, name, "replace")
    store.write(report, name, "append")
    try:
        store.write(report, name, "fail")
    except TableExists:
        pass
    else:
        raise RuntimeError("fail-if-exists mode wrote over an existing table")
    return store.read(name)


def gold_tables(layers: Layers) -> dict[str, DataFrame]:
    """The seven gold reports under their stored names."""
    return {table: reports.GOLD_REPORTS[report](layers.silver)
            for report, table in schemas.GOLD_TABLES.items()}


def gold_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The seven gold reports as CSV folders with a header; row counts read back."""
    root = new_run_dir(spark, "gold-csv")
    return sinks.export_csv(spark, gold_tables(Layers.open(spark, folder)), root)


def layer_tables(layers: Layers) -> dict[str, DataFrame]:
    """Bronze, silver and gold tables under their stored names, for SQL."""
    return {schemas.BRONZE_CUSTOMERS: layers.customers, schemas.BRONZE_WEATHER: layers.weather,
            schemas.BRONZE_ORDERS: layers.orders, schemas.SILVER_SALES: layers.silver,
            **gold_tables(layers)}


EXAMPLE_QUERY = """
SELECT weather_description, COUNT(*) AS n_lines, SUM(quantity) AS units
FROM silver_sales
GROUP BY weather_description
"""


def sql_query_source(spark: SparkSession, folder: str, query: str = EXAMPLE_QUERY) -> DataFrame:
    """Caller-supplied SQL over the layer tables (registered as views)."""
    return sinks.run_sql(spark, query, layer_tables(Layers.open(spark, folder)))


def embedded_database(name: str) -> sinks.JdbcTarget:
    """An in-memory Derby database inside this JVM: visible only to this process (local mode)."""
    return sinks.JdbcTarget(f"jdbc:derby:memory:{name};create=true",
                            {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                            {"pushDownPredicate": "false"})


def publish_gold_to_database(spark: SparkSession, folder: str,
                             target: sinks.JdbcTarget | None = None) -> DataFrame:
    """Replace the seven gold tables in a relational database; row counts read back from it.

    ``target`` names the database and carries its credentials; without one, an in-process
    embedded database is used (single-process sessions only).
    """
    if target is None:
        target = embedded_database(new_run_dir(spark, "gold-db").rsplit("/", 1)[-1]
                                   .replace("-", "_"))
    return sinks.publish_tables(spark, gold_tables(Layers.open(spark, folder)), target)


# --- resumable refresh and lookups ------------------------------------------------------------

def refresh_root(spark: SparkSession, folder: str) -> str:
    """The stable table folder of refreshes of one raw folder (so a rerun can resume)."""
    return join_path(table_root(spark, folder), "resumable")


def resume_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run (or finish) the full refresh of ``folder``, keeping tables an earlier run finished."""
    return run_refresh(spark, folder, refresh_root(spark, folder), resume=True)


def weather_lookup_enrichment(spark: SparkSession, folder: str,
                              service: http.Service | None = None,
                              max_age_hours: float = 24.0) -> DataFrame:
    """One weather request per distinct coordinate pair of the current customer records.

    Good answers that an earlier run stored less than ``max_age_hours`` ago are used again. All
    raw answers, failures included, replace table ``weather_lookup_answers``.
    """
    store, name = tables(spark, folder), "weather_lookup_answers"
    wanted = W.request_urls(Layers.open(spark, folder).customers)
    earlier = store.read(name) if store.exists(name) else None
    answers = http.fetch_urls(wanted, service or http.live_service(), earlier, max_age_hours)
    store.write(stage(wanted.join(answers, "url"), "weather-lookups"), name)
    return store.read(name)


def weather_lookup_landing(spark: SparkSession, folder: str, service: http.Service | None = None,
                           max_age_hours: float = 24.0) -> DataFrame:
    """Look up the weather of all current customers and land the answers as ``bronze_weather``.

    Customers at the same coordinates share one request and get a row each. If no lookup succeeds,
    the job fails and the table stays as it was.
    """
    answers = weather_lookup_enrichment(spark, folder, service, max_age_hours)
    landed = W.customer_readings(Layers.open(spark, folder).customers, answers)
    if landed.isEmpty():
        raise NoWeatherReadings("no weather lookup succeeded; nothing was overwritten")
    store = tables(spark, folder)
    store.write(landed, schemas.BRONZE_WEATHER, keys=["customer_id"])
    return store.read(schemas.BRONZE_WEATHER)


def customer_api_fetch(spark: SparkSession, feeds: DataFrame, service: http.Service | None = None,
                       pages_at_once: int = 16) -> DataFrame:
    """Fetch all pages of the customer API and store each raw answer with its status and time.

    ``feeds`` has one row per feed, whose ``feed`` is a URL with ``{page}`` in place of the page
    number, counted from 1. Each feed is read in groups of ``pages_at_once`` pages up to its end:
    an empty page or a 404. A group with neither an end nor a good answer is an outage and raises
    an error once the answers so far are stored.
    """
    service, store, first = service or http.live_service(), _store(spark, "customer-api"), 1
    empty = (F.col("status") == 200) & F.col("body").rlike(r"^\s*\[\s*\]\s*$")
    end = F.min(F.when(empty | (F.col("status") == 404), F.col("page")))
    while True:
        numbers = F.sequence(F.lit(first), F.lit(first + pages_at_once - 1))
        pages = (feeds.select("feed", F.explode(numbers).alias("page"))
                 .withColumn("url", F.replace("feed", F.lit("{page}"), F.col("page").cast("string"))))
        answers = stage(pages.join(service(pages.select("url")), "url"), "customer-api-pages")
        ends = stage(answers.groupBy("feed").agg(
            end.alias("last"), F.count_if(F.col("status") == 200).alias("n_good")),
            "customer-api-ends")
        kept = answers.join(ends, "feed").where(F.col("last").isNull() |
                                                (F.col("page") <= F.col("last")))
        store.write(kept.select("feed", "page", "url", "status", "body", "error",
                                F.col("requested_at").alias("fetched_at")),
                    "customer_api_pages", "append")
        feeds = ends.where(F.col("last").isNull())
        if not feeds.where(F.col("n_good") == 0).isEmpty():
            raise ConnectionError(f"no answer from page {first} on; earlier ones: {store.root}")
        if feeds.isEmpty():
            return store.read("customer_api_pages")
        first += pages_at_once


class NoCustomerPages(RuntimeError):
    """No page of the customer API was answered, so no customer is known."""


def customer_api_landing(spark: SparkSession, answers: DataFrame, root: str) -> DataFrame:
    """Store the answers of the customer API and land them as table ``bronze_customers`` under ``root``.

    ``answers`` has one row per page (``http.RESPONSE_SCHEMA``) and is evaluated once, so it may call
    the API: ``http.read_answers(spark, urls)`` or ``http.fetch_urls(pages, service)``. All answers,
    failures included, replace table ``customer_api_answers``.
    """
    open_store(spark, root).write(answers, "customer_api_answers")
    return land_customer_answers(spark, root)


def land_customer_answers(spark: SparkSession, root: str) -> DataFrame:
    """Land the stored answers of the customer API, without new requests.

    A customer on several pages is taken from the last URL in order, wherever its answer came in time.
    If no page was answered, the job fails and the table stays as it was.
    """
    store = open_store(spark, root)
    pages = store.read("customer_api_answers").select(
        F.col("url").alias("page_id"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"), "status", "body")
    if pages.where((F.col("status") == 200) & J.is_array(J.parse("body"))).isEmpty():
        raise NoCustomerPages("no page was answered; nothing was overwritten")
    store.write(C.current_records(pages), schemas.BRONZE_CUSTOMERS, keys=["id"])
    return store.read(schemas.BRONZE_CUSTOMERS)


# --- identity, conflicts, margins, restatements and lookup retries ------------------------------

def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return C.identity_groups(open_raw(spark, folder).customer_pages)


def customer_record_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    raw = open_raw(spark, folder)
    return C.record_conflicts(raw.customer_pages, raw.parallel_customer_pages)


def product_margins(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.open(spark, folder)
    return asof.product_margins(layers.silver, layers.raw.product_catalog)


def monthly_revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return Q.monthly_revenue_restatements(open_raw(spark, folder).order_lines)


def late_revenue_reserve(spark: SparkSession, folder: str,
                         known_until: dt.date = dt.date(2024, 5, 31)) -> DataFrame:
    return Q.late_revenue_reserve(open_raw(spark, folder).order_lines, known_until)


def category_margin_trend(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.open(spark, folder)
    return asof.category_margin_trend(layers.silver, layers.raw.product_catalog)


def weather_demand_effect(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.open(spark, folder)
    return asof.weather_demand_effect(
        layers.raw.order_lines, layers.customers, layers.raw.weather_observations)


def sales_per_weather_condition_by_month(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.open(spark, folder)
    return asof.sales_per_weather_condition_by_month(
        layers.raw.order_lines, layers.customers, layers.raw.weather_observations)


def weather_lookup_retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Store the queue of failed lookups as table ``weather_lookup_retry_queue`` for the next run."""
    layers, store = Layers.open(spark, folder), tables(spark, folder)
    store.write(W.retry_queue(layers.customers, layers.raw.weather_responses),
                "weather_lookup_retry_queue")
    return store.read("weather_lookup_retry_queue")
