"""Explicit schemas for the shop's input tables. Schema inference is never used."""

RAW_ORDERS = """
    order_id string, customer_id string, order_date timestamp, status string,
    total_amount decimal(10,2), discount_amount decimal(10,2), shipping_cost decimal(10,2),
    payment_method string, shipping_address_city string, shipping_address_country string,
    device_type string, traffic_source string, created_at timestamp"""

RAW_ORDER_ITEMS = """
    order_id string, product_id string, product_name string, category string,
    subcategory string, brand string, quantity bigint, unit_price decimal(10,2),
    total_price decimal(10,2), created_at timestamp"""

RAW_CUSTOMERS = """
    customer_id string, email string, first_name string, last_name string, gender string,
    age smallint, city string, country string, registration_date date,
    customer_lifetime_value decimal(10,2), preferred_category string, is_premium boolean,
    created_at timestamp"""

RAW_PRODUCTS = """
    product_id string, product_name string, category string, subcategory string, brand string,
    supplier string, unit_cost decimal(10,2), unit_price decimal(10,2), weight_kg decimal(5,2),
    is_active boolean, launch_date date, created_at timestamp"""

FEED_ENVELOPE = "feed_id bigint, file_name string, received_at timestamp"

TEXT_FEED = f"{FEED_ENVELOPE}, body string"

CUSTOMER_TEXT = """
    customer_id string, email string, first_name string, last_name string, gender string,
    age string, city string, country string, registration_date string,
    customer_lifetime_value string, preferred_category string, is_premium string"""

CUSTOMER_FEED = f"{FEED_ENVELOPE}, {CUSTOMER_TEXT}"

ORDER_RETURNS = """
    return_id bigint, order_id string, product_id string, quantity bigint, reason string,
    returned_at timestamp"""

PRODUCT_REVIEWS = """
    review_id bigint, product_id string, customer_id string, rating smallint,
    review_text string, created_at timestamp"""

# Event timestamps stored without a time zone are interpreted as UTC.
EVENTS = """
    event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string"""

INPUT_TABLES = {
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "order_feed": TEXT_FEED,
    "product_feed": TEXT_FEED,
    "customer_feed": CUSTOMER_FEED,
    "order_returns": ORDER_RETURNS,
    "product_reviews": PRODUCT_REVIEWS,
    "events": EVENTS,
}
