"""Entry points: one function per query, each ``(spark, source) -> DataFrame``.

``source`` is the folder holding the raw inputs as ``<name>.parquet``.  Every
function pins the session zone to UTC, reads only the inputs it needs and
returns a lazy DataFrame (rankings inside are materialised on the way).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from emporium.plans import analyses as an
from emporium.plans import baskets, buyers, demand, lanes, marketing, payments, prices, risk
from emporium.plans import catalog as cat
from emporium.plans import reports as rep
from emporium.plans.masking import store_masked_copies
from emporium.plans.marketplace import MarketplaceStar, iso_week_dimension, rank_instants
from emporium.plans.refresh import catalog_refresh, marketplace_refresh
from emporium.plans.rejects import store_rejects
from emporium.session import pin_utc
from emporium.sources.raw import RawTables
from emporium.sources.schemas import MARKETING_SCHEMAS, MARKETPLACE_SCHEMAS, RAW_SCHEMAS
from emporium.sources.tables import Warehouse, new_run_id


def _raw(spark: SparkSession, source: str) -> RawTables:
    pin_utc(spark)
    return RawTables(spark, source)


def _star(raw: RawTables) -> MarketplaceStar:
    return MarketplaceStar(
        orders=raw.order_headers,
        items=raw.order_items,
        payments=raw.order_payments,
        reviews=raw.order_reviews,
        customers=raw.customers,
        sellers=raw.sellers,
        geolocations=raw.geolocations,
        products=raw.products,
        category_names=raw.category_names,
    )


# -- marketplace star ----------------------------------------------------------
def dim_customers(spark: SparkSession, source: str) -> DataFrame:
    """Customer dimension: each distinct customer with the coordinates of its zip's chosen point."""
    return _star(_raw(spark, source)).dim_customers()


def dim_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Seller dimension: each seller, zip text as given, with its zip's chosen point."""
    return _star(_raw(spark, source)).dim_sellers()


def dim_product_category(spark: SparkSession, source: str) -> DataFrame:
    """Products with their English category name; size attributes dropped."""
    return _star(_raw(spark, source)).dim_product_category()


def dim_order_status(spark: SparkSession, source: str) -> DataFrame:
    """Order statuses numbered 1..n in descending text order, NULL last."""
    return _star(_raw(spark, source)).dim_order_status()


def dim_date(spark: SparkSession, source: str) -> DataFrame:
    """Instant dimension: every distinct second of orders, items and reviews, numbered in time order, with calendar attributes."""
    return _star(_raw(spark, source)).dim_date()


def dim_date_iso_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Instant ids with ISO week-based year_week and Monday week_start."""
    raw = _raw(spark, source)
    return iso_week_dimension(rank_instants(raw.order_headers, raw.order_items, raw.order_reviews))


def fact_orders(spark: SparkSession, source: str) -> DataFrame:
    """Order-item fact with status id and six instant ids (item grain, repeated items kept)."""
    return _star(_raw(spark, source)).fact_orders()


def fact_payments(spark: SparkSession, source: str) -> DataFrame:
    """Payment fact with customer, status id and five order instant ids; split payments stay separate rows."""
    return _star(_raw(spark, source)).fact_payments()


def fact_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Review fact with customer, status id and the two review instant ids; text kept byte for byte."""
    return _star(_raw(spark, source)).fact_reviews()


# -- gold reports ------------------------------------------------------------------
def order_performance_report(spark: SparkSession, source: str) -> DataFrame:
    """Orders, sales, freight and delivery days by delivery period, time of day, status and customer place."""
    raw = _raw(spark, source)
    return rep.order_performance_report(raw.order_headers, raw.order_items, raw.customers)


def order_performance_by_year_month(spark: SparkSession, source: str) -> DataFrame:
    """The order performance report keyed by year_month instead of month and week starts."""
    raw = _raw(spark, source)
    return rep.order_performance_by_year_month(raw.order_headers, raw.order_items, raw.customers)


def order_payment_channel_report(spark: SparkSession, source: str) -> DataFrame:
    """Payment rows and their exact total by delivery month, status and customer place."""
    raw = _raw(spark, source)
    return rep.order_payment_channel_report(raw.order_headers, raw.order_payments, raw.customers)


def payment_performance_by_year_month(spark: SparkSession, source: str) -> DataFrame:
    """The payment report keyed by delivery year_month."""
    raw = _raw(spark, source)
    return rep.payment_performance_by_year_month(raw.order_headers, raw.order_payments, raw.customers)


# -- warehouse loads -------------------------------------------------------------------
def marketplace_warehouse_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Full marketplace load into stored tables; returns (table_name, row_count)."""
    return marketplace_refresh(spark, source)


def catalog_warehouse_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Full catalog load from the posting feed into stored tables; returns (table_name, row_count)."""
    return catalog_refresh(spark, source)


# -- business analyses -----------------------------------------------------------------
def orders_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Number of orders per status, largest first."""
    return an.orders_by_status(_raw(spark, source).order_headers)


def orders_with_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Orders with purchase year, year-month, weekday name and time of day."""
    return an.orders_with_calendar(_raw(spark, source).order_headers)


def orders_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Orders per purchase month (yyyyMM), oldest first."""
    return an.orders_by_month(_raw(spark, source).order_headers)


def orders_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Orders per purchase year, oldest first."""
    return an.orders_by_year(_raw(spark, source).order_headers)


def orders_by_month_region(spark: SparkSession, source: str) -> DataFrame:
    """Orders per purchase month and Brazilian region of the customer's zip point."""
    raw = _raw(spark, source)
    return an.orders_by_month_region(raw.order_headers, raw.customers, raw.geolocations)


def orders_by_month_state(spark: SparkSession, source: str) -> DataFrame:
    """Orders per purchase month and state of the customer's zip point."""
    raw = _raw(spark, source)
    return an.orders_by_month_state(raw.order_headers, raw.customers, raw.geolocations)


def orders_by_month_city(spark: SparkSession, source: str) -> DataFrame:
    """Orders per purchase month and accent-folded city of the customer's zip point."""
    raw = _raw(spark, source)
    return an.orders_by_month_city(raw.order_headers, raw.customers, raw.geolocations)


def cities_with_most_orders(spark: SparkSession, source: str) -> DataFrame:
    """The ten cities from which most orders come."""
    raw = _raw(spark, source)
    return an.cities_with_most_orders(raw.order_headers, raw.customers, raw.geolocations)


def orders_by_weekday_time_of_day(spark: SparkSession, source: str) -> DataFrame:
    """Orders per purchase weekday (name and Sunday-first number) and time-of-day bucket."""
    return an.orders_by_weekday_time_of_day(_raw(spark, source).order_headers)


def orders_with_many_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose items come from more than three distinct sellers, with seller and item counts."""
    return an.orders_with_many_sellers(_raw(spark, source).order_items)


def undelivered_orders(spark: SparkSession, source: str) -> DataFrame:
    """Orders without a customer delivery time, whatever their status."""
    return an.undelivered_orders(_raw(spark, source).order_headers)


def customer_regions(spark: SparkSession, source: str) -> DataFrame:
    """Customers with the region of their state code and an accent-folded city."""
    return an.customer_regions(_raw(spark, source).customers)


def sales_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Exact sum of item prices per purchase month, freight excluded."""
    raw = _raw(spark, source)
    return an.sales_by_month(raw.order_headers, raw.order_items)


def sales_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Exact sum of item prices per purchase year, freight excluded."""
    raw = _raw(spark, source)
    return an.sales_by_year(raw.order_headers, raw.order_items)


def sales_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Sum and mean item price per state of the customer's zip point."""
    raw = _raw(spark, source)
    return an.sales_by_state(raw.order_headers, raw.order_items, raw.customers, raw.geolocations)


def sales_by_state_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Sales per state with every geolocation point of the zip weighing in (an item counts once per point)."""
    raw = _raw(spark, source)
    return an.sales_by_state(raw.order_headers, raw.order_items, raw.customers, raw.geolocations, fan_out=True)


def freight_average(spark: SparkSession, source: str) -> DataFrame:
    """Mean freight value over all item rows."""
    return an.freight_average(_raw(spark, source).order_items)


def freight_highest_states(spark: SparkSession, source: str) -> DataFrame:
    """The five states with the highest mean freight per item."""
    raw = _raw(spark, source)
    return an.freight_highest_states(raw.order_headers, raw.order_items, raw.customers, raw.geolocations)


def freight_lowest_states(spark: SparkSession, source: str) -> DataFrame:
    """The five states with the lowest mean freight per item."""
    raw = _raw(spark, source)
    return an.freight_lowest_states(raw.order_headers, raw.order_items, raw.customers, raw.geolocations)


def delivery_time_average(spark: SparkSession, source: str) -> DataFrame:
    """Mean calendar days from purchase to delivery over delivered orders."""
    return an.delivery_time_average(_raw(spark, source).order_headers)


def delivery_fastest_states(spark: SparkSession, source: str) -> DataFrame:
    """The five states with the shortest mean delivery time (rounded to 2 places)."""
    raw = _raw(spark, source)
    return an.delivery_fastest_states(raw.order_headers, raw.customers, raw.geolocations)


def delivery_slowest_states(spark: SparkSession, source: str) -> DataFrame:
    """The five states with the longest mean delivery time (rounded to 2 places)."""
    raw = _raw(spark, source)
    return an.delivery_slowest_states(raw.order_headers, raw.customers, raw.geolocations)


def delay_average(spark: SparkSession, source: str) -> DataFrame:
    """Mean days past the estimate over late orders only."""
    return an.delay_average(_raw(spark, source).order_headers)


def delay_highest_states(spark: SparkSession, source: str) -> DataFrame:
    """The five states with the highest mean delay of late orders."""
    raw = _raw(spark, source)
    return an.delay_highest_states(raw.order_headers, raw.customers, raw.geolocations)


def delay_lowest_states(spark: SparkSession, source: str) -> DataFrame:
    """The five states with the lowest mean delay of late orders."""
    raw = _raw(spark, source)
    return an.delay_lowest_states(raw.order_headers, raw.customers, raw.geolocations)


def payments_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Payment rows per payment type, largest first."""
    return an.payments_by_type(_raw(spark, source).order_payments)


def payments_by_installments(spark: SparkSession, source: str) -> DataFrame:
    """Payment rows per number of installments."""
    return an.payments_by_installments(_raw(spark, source).order_payments)


def payments_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Exact sum of payments per purchase month, newest first."""
    raw = _raw(spark, source)
    return an.payments_by_month(raw.order_headers, raw.order_payments)


def payments_by_type_and_month(spark: SparkSession, source: str) -> DataFrame:
    """Payment rows and their exact total per purchase month and payment type."""
    raw = _raw(spark, source)
    return an.payments_by_type_and_month(raw.order_headers, raw.order_payments)


def seller_delivery_performance(spark: SparkSession, source: str) -> DataFrame:
    """Per seller: item rows, exact sales, mean delivery days and share of late deliveries."""
    raw = _raw(spark, source)
    return an.seller_delivery_performance(raw.order_headers, raw.order_items)


def review_score_by_delay(spark: SparkSession, source: str) -> DataFrame:
    """Review rows and mean review score per delivery-delay bucket."""
    raw = _raw(spark, source)
    return an.review_score_by_delay(raw.order_headers, raw.order_reviews)


def split_payment_orders(spark: SparkSession, source: str) -> DataFrame:
    """Orders paid with more than two payment rows."""
    return an.split_payment_orders(_raw(spark, source).order_payments)


def items_per_order(spark: SparkSession, source: str) -> DataFrame:
    """Item rows per order, largest first."""
    return an.items_per_order(_raw(spark, source).order_items)


def order_lookup(spark: SparkSession, source: str, order_id: str) -> DataFrame:
    """One order's header, item and payment rows, the id matched exactly."""
    raw = _raw(spark, source)
    return an.order_lookup(raw.order_headers, raw.order_items, raw.order_payments, order_id)


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Products that share orders, and how much more often than by chance, for recommendations."""
    return baskets.products_bought_together(_raw(spark, source).order_items)


# -- buyers ----------------------------------------------------------------------------
def repeat_buyers_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Per purchase month, the buyers who order for the first time and those who order again."""
    raw = _raw(spark, source)
    return buyers.repeat_buyers_by_month(raw.order_headers, raw.customers)


def customer_address_history(spark: SparkSession, source: str) -> DataFrame:
    """Every address a buyer has ordered from, with the time span in which it was valid."""
    raw = _raw(spark, source)
    return buyers.customer_address_history(raw.order_headers, raw.customers)


def buyer_value_segments(spark: SparkSession, source: str) -> DataFrame:
    """Score every buyer by how recently, how often and for how much they bought, to choose whom to reward or win back."""
    raw = _raw(spark, source)
    return buyers.buyer_value_segments(raw.order_headers, raw.customers, raw.order_items)


def masked_customer_copy(spark: SparkSession, source: str, secret: bytes) -> DataFrame:
    """Store copies of customers, orders and reviews that join and count alike, but in which no buyer can be recognised."""
    return store_masked_copies(_raw(spark, source), Warehouse(spark, "masked"), secret)


# -- payments and freight --------------------------------------------------------------
def order_payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """What each order cost against what was paid for it, to find missing, short and surplus payments."""
    raw = _raw(spark, source)
    return payments.order_payment_reconciliation(raw.order_headers, raw.order_items, raw.order_payments)


def shipping_lanes(spark: SparkSession, source: str) -> DataFrame:
    """Distance, freight and delivery time from seller states to customer states, for freight pricing."""
    raw = _raw(spark, source)
    return lanes.shipping_lanes(_shipped_items(raw))


def _shipped_items(raw: RawTables) -> DataFrame:
    return lanes.shipped_items(raw.order_headers, raw.order_items, raw.customers, raw.sellers, raw.geolocations)


# -- predictions -----------------------------------------------------------------------
def late_delivery_risk(spark: SparkSession, source: str, cutoff: str = "2018-07-01 00:00:00") -> DataFrame:
    """How likely each order bought from ``cutoff`` (UTC) on is to arrive late, learnt from what was known by then."""
    raw = _raw(spark, source)
    orders = risk.order_features(raw.order_headers, _shipped_items(raw))
    model = risk.LateDeliveryModel.learn(risk.known_outcomes(orders, cutoff))
    path = Warehouse(spark, "models").location("late_delivery", new_run_id())
    model.save(path)
    return risk.LateDeliveryModel.load(path).score(orders.where(F.col("order_purchase_timestamp") >= F.lit(cutoff).cast("timestamp")))


def category_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Weekly item sales to expect in every product category, with a test on the last four full weeks."""
    raw = _raw(spark, source)
    return demand.category_demand_forecast(raw.order_headers, raw.order_items, raw.products)


# -- marketing -------------------------------------------------------------------------
def lead_to_deal_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Store all leads with their deals, and compare the channels from first contact to revenue."""
    raw = _raw(spark, source)
    warehouse = Warehouse(spark, "marketing")
    warehouse.overwrite("leads", marketing.leads_with_deals(raw.marketing_leads, raw.closed_deals))
    return marketing.lead_to_deal_funnel(warehouse.read("leads"), raw.order_items)


def deal_funnel_by_business(spark: SparkSession, source: str) -> DataFrame:
    """Per business type and per segment, signed deals, sellers who went on to sell, their orders and revenue."""
    raw = _raw(spark, source)
    return marketing.deal_funnel_by_business(raw.closed_deals, raw.order_items)


def signed_seller_revenue_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Month by month, leads, deals, closing time, conversion and the accumulated revenue of signed sellers."""
    raw = _raw(spark, source)
    return marketing.signed_seller_revenue_by_month(raw.marketing_leads, raw.closed_deals, raw.order_headers, raw.order_items)


# -- rejected rows ---------------------------------------------------------------------
def fact_load_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Store every raw item, payment and review that the facts leave out, and list them with the reason."""
    return store_rejects(_raw(spark, source), Warehouse(spark, "rejects"))


# -- catalog star --------------------------------------------------------------------
def _catalog(spark: SparkSession, source: str, trim: bool = True) -> cat.CatalogStar:
    return cat.CatalogStar(_raw(spark, source).postings, trim_levels=trim)


def category_levels(spark: SparkSession, source: str) -> DataFrame:
    """Each posting's main, category and sub-category names (trimmed) with dense ids by name."""
    return _catalog(spark, source).category_levels()


def category_levels_raw(spark: SparkSession, source: str) -> DataFrame:
    """Category levels split on '>>' with surrounding spaces kept, with dense ids by name."""
    return _catalog(spark, source, trim=False).category_levels()


def dim_main_category(spark: SparkSession, source: str) -> DataFrame:
    """Level-1 category names with dense ids."""
    return _catalog(spark, source).dim_level("main_category")


def dim_category(spark: SparkSession, source: str) -> DataFrame:
    """Level-2 category names with dense ids."""
    return _catalog(spark, source).dim_level("category")


def dim_sub_category(spark: SparkSession, source: str) -> DataFrame:
    """Level-3 category names with dense ids."""
    return _catalog(spark, source).dim_level("sub_category")


def specification_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Per posting: the dense id of its raw specification text and five looked-up attributes."""
    return _catalog(spark, source).specification_attributes()


def dim_specification(spark: SparkSession, source: str) -> DataFrame:
    """One row per distinct raw specification text with its five looked-up attributes."""
    return _catalog(spark, source).dim_specification()


def dim_brand(spark: SparkSession, source: str) -> DataFrame:
    """Brands exactly as given, NULL included, with dense ids."""
    return _catalog(spark, source).dim_brand()


def dim_crawl_date(spark: SparkSession, source: str) -> DataFrame:
    """Distinct crawl time texts with dense ids and calendar parts in UTC."""
    return _catalog(spark, source).dim_crawl_date()


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    """Distinct product attribute tuples with the image list parsed; product_id may repeat."""
    return _catalog(spark, source).dim_product()


def fact_product_posting(spark: SparkSession, source: str) -> DataFrame:
    """One row per posting with dimension ids, prices, boolean flag and rating texts."""
    return _catalog(spark, source).fact_product_posting()


def category_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Posting-to-category links per level; levels 3 and 4 both count as sub-categories."""
    return cat.category_bridge(_raw(spark, source).postings)


def specification_rank_nested(spark: SparkSession, source: str) -> DataFrame:
    """Per posting, dense ids of its parsed specification list and of its raw category tree."""
    return cat.specification_rank_nested(_raw(spark, source).postings)


def description_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Lower-case ASCII word tokens of each description, in order."""
    return cat.description_tokens(_raw(spark, source).postings)


def description_clean_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Description tokens with English stop words and catalog filler words removed."""
    return cat.description_tokens(_raw(spark, source).postings, drop_stop_words=True)


def seeded_sample(spark: SparkSession, source: str) -> DataFrame:
    """Repeatable Bernoulli sample of postings at fraction 0.0025 (seed 99)."""
    return cat.seeded_sample(_raw(spark, source).postings)


def catalog_price_report(spark: SparkSession, source: str) -> DataFrame:
    """Postings, products, prices, discounts and ratings for every branch of the category tree."""
    return prices.catalog_price_report(_raw(spark, source).postings)


def hierarchy_depth(spark: SparkSession, source: str) -> DataFrame:
    """Mean number of levels in the postings' category paths."""
    return cat.hierarchy_depth(_raw(spark, source).postings)


def attribute_key_summary(spark: SparkSession, source: str) -> DataFrame:
    """Totals over all specification pairs: pairs, distinct keys, pairs without key."""
    return cat.attribute_key_summary(_raw(spark, source).postings)


def attribute_key_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Occurrences of each specification key, most frequent first."""
    return cat.attribute_key_frequency(_raw(spark, source).postings)


def attribute_columns(spark: SparkSession, source: str) -> DataFrame:
    """Per specification pair, five attribute columns holding its value or 'Not Available'."""
    return cat.attribute_columns(_raw(spark, source).postings)


def profile_column_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Postings whose product rating text equals the overall rating text."""
    return cat.profile_column_agreement(_raw(spark, source).postings)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
