"""Table names, column orders and declared types of the layer tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw input tables (one Parquet dataset each).
ORDER_LINES = "order_lines"
ORDER_CSV_LINES = "order_csv_lines"
CUSTOMER_PAGES = "customer_pages"
WEATHER_RESPONSES = "weather_responses"
RAW_TABLES = (ORDER_LINES, ORDER_CSV_LINES, CUSTOMER_PAGES, WEATHER_RESPONSES)

# Stored layer tables, in the order a full refresh writes them.
BRONZE_CUSTOMERS = "bronze_customers"
BRONZE_ORDERS = "bronze_orders"
BRONZE_WEATHER = "bronze_weather"
SILVER_SALES = "silver_sales"
GOLD_TABLES = {
    "total_sales_by_customer": "gold_total_sales_by_customer",
    "avg_order_quantity_per_product": "gold_avg_order_quantity_per_product",
    "top_selling_products": "gold_top_selling_products",
    "top_selling_customers": "gold_top_selling_customers",
    "sales_trends_monthly": "gold_sales_trends_monthly",
    "sales_trends_quarterly": "gold_sales_trends_quarterly",
    "sales_per_weather_condition": "gold_sales_per_weather_condition",
}

ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]

ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CUSTOMER_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.LongType()),
    T.StructField("body", T.StringType()),
])

WEATHER_RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

ORDER_CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Customer object of the customer API: field paths (dotted) and their leaf types. All leaves
# are text, coordinates included; ``id`` is the record key.
CUSTOMER_FIELDS = [
    ("name", "string"), ("username", "string"), ("email", "string"), ("phone", "string"),
    ("website", "string"),
    ("company.name", "string"), ("company.catchPhrase", "string"), ("company.bs", "string"),
    ("address.street", "string"), ("address.suite", "string"), ("address.city", "string"),
    ("address.zipcode", "string"), ("address.geo.lat", "string"), ("address.geo.lng", "string"),
]
CUSTOMER_COLUMNS = [path.replace(".", "_") for path, _ in CUSTOMER_FIELDS]

ADDRESS_TYPE = T.StructType([
    T.StructField("street", T.StringType()),
    T.StructField("suite", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("geo", T.StructType([
        T.StructField("lat", T.StringType()), T.StructField("lng", T.StringType())])),
])
COMPANY_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("catchPhrase", T.StringType()),
    T.StructField("bs", T.StringType()),
])

# Current-weather answer: documented scalar field paths and their types, in stored order.
WEATHER_FIELDS = [
    ("base", "string"), ("visibility", "bigint"), ("dt", "bigint"), ("timezone", "bigint"),
    ("id", "bigint"), ("name", "string"), ("cod", "bigint"),
    ("coord.lon", "double"), ("coord.lat", "double"),
    ("weather[0].id", "bigint"), ("weather[0].main", "string"),
    ("weather[0].description", "string"), ("weather[0].icon", "string"),
    ("main.temp", "double"), ("main.feels_like", "double"), ("main.temp_min", "double"),
    ("main.temp_max", "double"), ("main.pressure", "bigint"), ("main.humidity", "bigint"),
    ("main.sea_level", "bigint"), ("main.grnd_level", "bigint"),
    ("wind.speed", "double"), ("wind.deg", "bigint"), ("wind.gust", "double"),
    ("clouds.all", "bigint"), ("sys.sunrise", "bigint"), ("sys.sunset", "bigint"),
    ("rain.1h", "double"),
]
WEATHER_COLUMNS = [path.replace("[0]", "").replace(".", "_") for path, _ in WEATHER_FIELDS]

SILVER_COLUMNS = [
    "customer_id", "product_id", "order_id", "quantity", "price", "order_date",
    "customer_name", "address_geo_lat", "address_geo_lng", "weather_description",
    "main_temp", "main_feels_like", "main_humidity", "wind_speed", "clouds_all",
]
SILVER_WEATHER_COLUMNS = ["weather_description", "main_temp", "main_feels_like",
                          "main_humidity", "wind_speed", "clouds_all"]

SILVER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("order_id", T.LongType()), T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()), T.StructField("order_date", T.DateType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("address_geo_lat", T.StringType()),
    T.StructField("address_geo_lng", T.StringType()),
    T.StructField("weather_description", T.StringType()),
    T.StructField("main_temp", T.DoubleType()), T.StructField("main_feels_like", T.DoubleType()),
    T.StructField("main_humidity", T.LongType()), T.StructField("wind_speed", T.DoubleType()),
    T.StructField("clouds_all", T.LongType()),
])
