"""Named jobs: one function per job, each taking ``(spark, folder)``.

``folder`` holds the five raw tables as Parquet (``shops``, ``product_feed``,
``fx_rates``, ``shoppers``, ``order_lines``). Each function reads them, runs the
job with its default parameters and returns the result as a DataFrame. Jobs that
load tables write them into the ``retail`` database of the session's warehouse.
The functions are thin: the work lives in :mod:`tillroll.plans` and
:mod:`tillroll.streaming`, which take DataFrames and parameters directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    approx, baskets, cube, currency, customer_changes, customers, delivery, forecast, loading, openings, products, quality,
    report, returning, sales, stores,
)
from tillroll.plans.lines import Star
from tillroll.sources.raw import RawTables, read_raw


def _star(spark: SparkSession, folder: str) -> Star:
    return Star.from_raw(RawTables.from_folder(spark, folder))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).lines()


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables.from_folder(spark, folder)


# ---------------------------------------------------------------- base tables

def build_enriched_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder)


def clean_money(spark: SparkSession, folder: str) -> DataFrame:
    return loading.clean_money(_raw(spark, folder).product_feed)


# ---------------------------------------------------------------- revenue over time

def annual_performance(spark: SparkSession, folder: str) -> DataFrame:
    return sales.annual_performance(_lines(spark, folder))


def annual_report_text(spark: SparkSession, folder: str) -> DataFrame:
    return sales.annual_report_text(sales.annual_performance(_lines(spark, folder)))


def channel_share(spark: SparkSession, folder: str) -> DataFrame:
    return sales.channel_share(_lines(spark, folder))


def daily_channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_channel_revenue(_lines(spark, folder))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_revenue_growth(_lines(spark, folder))


def order_headers(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_headers(_lines(spark, folder))


def partial_year_detection(spark: SparkSession, folder: str) -> DataFrame:
    return sales.partial_year_detection(_raw(spark, folder).order_lines)


def sales_with_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return sales.sales_with_dimensions(star.lines(), star.stores, star.products, star.customers)


# ---------------------------------------------------------------- loads

def _loaded(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(f"`{loading.DATABASE}`.`{table}`")


def load_stores(spark: SparkSession, folder: str) -> DataFrame:
    loading.load_stores(spark, _raw(spark, folder).shops)
    return _loaded(spark, "store")


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    loading.load_products(spark, _raw(spark, folder).product_feed)
    return _loaded(spark, "product")


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    loading.load_customers(spark, _raw(spark, folder).shoppers)
    return _loaded(spark, "customer")


def load_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    loading.load_exchange_rates(spark, _raw(spark, folder).fx_rates)
    return _loaded(spark, "exchange_rates")


def load_sales(spark: SparkSession, folder: str) -> DataFrame:
    loading.load_sales(spark, _raw(spark, folder).order_lines)
    return _loaded(spark, "sales")


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    return loading.load_star_schema(spark, _raw(spark, folder))


def business_questions_report(spark: SparkSession, folder: str) -> DataFrame:
    return report.business_questions_report(spark, _raw(spark, folder))


# ---------------------------------------------------------------- data checks

def check_money_parse(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_money_parse(_raw(spark, folder).product_feed)


def check_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_null_keys(_raw(spark, folder).order_lines)


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_duplicate_keys(_raw(spark, folder).order_lines)


def check_order_number_length(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_order_number_length(_raw(spark, folder).order_lines)


def check_orphans(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return quality.check_orphans(raw.order_lines, raw.shops, raw.product_feed, raw.shoppers)


def profile_store_currencies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_store_currencies(_raw(spark, folder).order_lines)


def check_online_undelivered(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_online_undelivered(_raw(spark, folder).order_lines)


def check_physical_delivered(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_physical_delivered(_raw(spark, folder).order_lines)


def profile_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_date_range(_raw(spark, folder).order_lines)


def check_store_area(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_store_area(_raw(spark, folder).shops)


def check_rate_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_rate_duplicates(_raw(spark, folder).fx_rates)


def check_missing_rates(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return currency.check_missing_rates(star.lines(), star.rates)


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_audit(_raw(spark, folder))


# ---------------------------------------------------------------- stores

def store_ranking(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return stores.store_ranking(Star.from_raw(raw).lines(), raw.shops,
                                report.latest_order_date(raw.order_lines))


def store_country_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return stores.store_country_drilldown(Star.from_raw(raw).lines(), raw.shops,
                                          report.busiest_country(raw.shops),
                                          report.latest_order_date(raw.order_lines))


def store_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return stores.store_activity_span(star.sales, _raw(spark, folder).shops)


def store_yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return stores.store_yearly_performance(_lines(spark, folder))


def store_productivity_trend(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return stores.store_productivity_trend(Star.from_raw(raw).lines(), raw.shops)


def basket_size(spark: SparkSession, folder: str) -> DataFrame:
    return sales.basket_size(_lines(spark, folder))


def store_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    return stores.store_age_profile(store_ranking(spark, folder))


# ---------------------------------------------------------------- products

def pareto_units(spark: SparkSession, folder: str) -> DataFrame:
    return products.pareto_units(_lines(spark, folder))


def pareto_profit(spark: SparkSession, folder: str) -> DataFrame:
    return products.pareto_profit(_lines(spark, folder))


def top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_by_units(_lines(spark, folder))


def top_products_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_by_profit(_lines(spark, folder))


def star_products(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return products.star_products(star.lines(), star.products)


def product_yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_yearly_performance(_lines(spark, folder))


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return products.category_performance(star.lines(), star.products)


def brand_share(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return products.brand_share(star.lines(), star.products)


def loss_making_products(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return products.loss_making_products(star.lines(), star.products)


# ---------------------------------------------------------------- delivery

def lead_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.lead_time_summary(_lines(spark, folder))


def lead_time_bands(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.lead_time_bands(_lines(spark, folder))


# ---------------------------------------------------------------- customers

def purchase_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return customers.purchase_frequency(_lines(spark, folder))


def customer_frequency_bands(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_frequency_bands(_lines(spark, folder))


def customer_channel_count(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_channel_count(_lines(spark, folder))


def first_day_channel_count(spark: SparkSession, folder: str) -> DataFrame:
    return customers.first_day_channel_count(_lines(spark, folder))


def customer_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_first_purchase(_lines(spark, folder))


def channel_migration(spark: SparkSession, folder: str) -> DataFrame:
    return customers.channel_migration(_lines(spark, folder))


def new_customer_channel_migration(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_customer_channel_migration(_lines(spark, folder))


def customer_yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_yearly_summary(_lines(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(_lines(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_lifetime_value(_lines(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_segments(_lines(spark, folder))


def repeat_purchase_gap(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_purchase_gap(_lines(spark, folder))


def customer_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return customers.customer_country_revenue(star.lines(), star.customers)


# ---------------------------------------------------------------- currency

def fx_growth_gap(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return currency.fx_growth_gap(star.lines(), star.rates)


def store_year_currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return currency.store_year_currency_totals(star.lines(), star.rates)


def sales_in_local_currency(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return currency.sales_in_local_currency(star.lines(), star.rates)


def currency_revenue(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return currency.currency_revenue(currency.local_currency_lines(star.lines(), star.rates))


# ---------------------------------------------------------------- approximate answers

def approx_customers_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_customers_per_year(_lines(spark, folder))


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_lead_time_quantiles(_lines(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_order_value_quantiles(sales.order_headers(_lines(spark, folder)))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(_lines(spark, folder))


# ---------------------------------------------------------------- streams

def _stream_setup(spark: SparkSession, folder: str, job: str):
    from tillroll.streaming.runner import StreamLayout, order_lines_source

    source = order_lines_source(folder)
    return source, StreamLayout.for_source(spark, source, job)


def stream_load_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.streaming import runner

    source, layout = _stream_setup(spark, folder, "stream_load_order_lines")
    return runner.stream_load_order_lines(spark, source, layout)


def stream_daily_channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.streaming import runner

    source, layout = _stream_setup(spark, folder, "stream_daily_channel_revenue")
    return runner.stream_daily_channel_revenue(spark, source, _raw(spark, folder).product_feed, layout)


def stream_customer_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.streaming import runner

    source, layout = _stream_setup(spark, folder, "stream_customer_first_purchase")
    return runner.stream_customer_first_purchase(spark, source, layout)


def stream_quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.streaming import runner

    source, layout = _stream_setup(spark, folder, "stream_quality_counters")
    return runner.stream_quality_counters(spark, source, _raw(spark, folder), layout)


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_affinity(_lines(spark, folder))


def store_cannibalisation(spark: SparkSession, folder: str) -> DataFrame:
    products_ = loading.product_table(_raw(spark, folder).product_feed)[0]
    return openings.store_cannibalisation(
        read_raw(spark, folder, "branches"), read_raw(spark, folder, "branch_sales"), products_)


def lead_time_retention(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    return delivery.lead_time_retention(lines, customers.customer_first_purchase(lines))


def store_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.store_revenue_forecast(_lines(spark, folder))


def customer_return_score(spark: SparkSession, folder: str) -> DataFrame:
    return returning.customer_return_score(_lines(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return customer_changes.revenue_bridge(_lines(spark, folder))


def channel_crossover(spark: SparkSession, folder: str) -> DataFrame:
    return customer_changes.channel_crossover(_lines(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return cube.write_sales_cube(_star(spark, folder))
