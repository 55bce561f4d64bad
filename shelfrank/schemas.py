"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

from dataclasses import dataclass, replace

RECOMMENDS = "recommends array<struct<product_id:bigint,score:double>>"

PRODUCT = "product_id bigint, product_name string, image_url string, categories string"
RATING = "user_id bigint, product_id bigint, score double, rated_at int"
USER = "user_id bigint, username string, password string"
LINE = "line_id bigint, raw_line string"
MESSAGE = "message_id bigint, received_at timestamp, payload string"
CACHE_LIST = "cache_key string, entries array<string>"
USER_LIST = f"user_id bigint, {RECOMMENDS}"
PRODUCT_LIST = f"product_id bigint, {RECOMMENDS}"
SERVED_LIST = f"list_id bigint, {USER_LIST}"
USER_VECTOR = "user_id bigint, features array<float>"
PRODUCT_VECTOR = "product_id bigint, features array<float>"
REJECTED_LINE = "source_table string, line_id bigint, reason string, field_number int, raw_line string"


@dataclass(frozen=True)
class TableSpec:
    """Schema and file layout of a stored table.

    Attributes:
        key: Primary key columns, for tables that support upserts.
        bucket_by: Column used to hash-partition rows into subdirectories and to sort within each bucket.
        lookup_by: Columns with Bloom filters, which let point lookups skip row groups.
        long_lists: Whether a row may hold an array with an entry for every product in the catalogue.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    bucket_by: str | None = None
    lookup_by: tuple[str, ...] = ()
    long_lists: bool = False


_USER = ("user_id",)
_PRODUCT = ("product_id",)
_PAIR = ("user_id", "product_id")

# Initial and incremental loads.
PRODUCTS = TableSpec("products", PRODUCT, bucket_by="product_id", lookup_by=_PRODUCT)
RATINGS = TableSpec("ratings", RATING, bucket_by="user_id", lookup_by=_USER)
RATINGS_BY_PRODUCT = TableSpec(
    "ratings_by_product", RATING, bucket_by="product_id", lookup_by=_PRODUCT
)
USERS = TableSpec("users", USER, bucket_by="user_id", lookup_by=_USER)
REJECTED_LINES = TableSpec("rejected_lines", REJECTED_LINE)
REJECTED_DELIVERY_LINES = TableSpec(
    "rejected_delivery_lines", f"delivery string, {REJECTED_LINE}"
)
CATALOGUE = TableSpec("catalogue", PRODUCT, key=_PRODUCT, lookup_by=_PRODUCT)
LATEST_RATINGS = TableSpec(
    "latest_ratings",
    f"{RATING}, from_stream boolean",
    key=_PAIR,
    bucket_by="user_id",
    lookup_by=_USER,
)

# Statistics.
MONTHLY_POPULARITY = TableSpec(
    "monthly_popularity",
    "product_id bigint, year_month int, rating_count bigint",
    key=("product_id", "year_month"),
)
AVERAGE_SCORES = TableSpec(
    "average_scores",
    "product_id bigint, rating_count bigint, score_sum double, avg_score double",
    key=_PRODUCT,
)

# Matrix factorization model and its recommendation lists.
USER_FACTORS = TableSpec("user_factors", USER_VECTOR, key=_USER)
PRODUCT_FACTORS = TableSpec("product_factors", PRODUCT_VECTOR, key=_PRODUCT)
SEARCH_RESULTS = TableSpec(
    "search_results",
    "factor_rank int, reg double, train_rows bigint, test_rows bigint, scored_rows bigint, "
    "rmse double, is_best boolean",
)
OFFLINE_LISTS = TableSpec("offline_lists", USER_LIST, lookup_by=_USER)
PRODUCT_LISTS = TableSpec(
    "product_lists", PRODUCT_LIST, key=_PRODUCT, lookup_by=_PRODUCT, long_lists=True
)

# Related products computed without a model.
ALSO_LIKED_LISTS = TableSpec(
    "also_liked_lists",
    "product_id bigint, recommends array<struct<product_id:bigint,score:double,shared_fans:bigint>>",
    lookup_by=_PRODUCT,
)
CATALOGUE_LISTS = TableSpec("catalogue_lists", PRODUCT_LIST, lookup_by=_PRODUCT)

# Serving tables for the storefront.
ONLINE_LISTS = TableSpec(
    "online_lists",
    f"{USER_LIST}, message_id bigint, sent_at bigint",
    key=_USER,
    bucket_by="user_id",
    lookup_by=_USER,
)
BACKFILLED_LISTS = TableSpec(
    "backfilled_lists",
    "user_id bigint, recommends array<struct<product_id:bigint,score:double,good_count:int,bad_count:int>>",
    lookup_by=_USER,
)
COMPACTED_LISTS = TableSpec(
    "compacted_lists",
    f"{SERVED_LIST}, superseded_lists bigint",
    key=_USER,
    lookup_by=_USER,
)
BLENDED_LISTS = TableSpec(
    "blended_lists",
    "user_id bigint, recommends array<struct<product_id:bigint,origin:string,score:double>>",
    lookup_by=_USER,
)
FEEDS = TableSpec(
    "feeds",
    "user_id bigint, recommends array<struct<product_id:bigint,score:double,"
    "product_name:string,image_url:string,avg_score:double>>",
    lookup_by=_USER,
)
RECENT_CACHE = TableSpec(
    "recent_cache", CACHE_LIST, bucket_by="cache_key", lookup_by=("cache_key",)
)

# Output and state of the streaming jobs.
STREAMED_RATINGS = TableSpec("streamed_ratings", f"message_id bigint, {RATING}")
REJECTED_MESSAGES = TableSpec(
    "rejected_messages", f"{MESSAGE}, reason string, field_number int"
)
STATEFUL_LISTS = TableSpec("stateful_lists", USER_LIST, key=_USER, lookup_by=_USER)
RECENTS = TableSpec(
    "recents",
    "user_id bigint, recents array<struct<rated_at:int,product_id:bigint,score:double>>",
    key=_USER,
    bucket_by="user_id",
    lookup_by=_USER,
)
STATEFUL_RECENTS = replace(RECENTS, name="stateful_recents")
RECENT_MESSAGES = TableSpec(
    "recent_messages",
    "user_id bigint, "
    "recents array<struct<turn:struct<sent_at:bigint,message_id:bigint>,product_id:bigint,score:double>>",
    key=_USER,
    bucket_by="user_id",
    lookup_by=_USER,
)
RATED_PRODUCTS = TableSpec(
    "rated_products",
    "user_id bigint, product_id bigint",
    key=_PAIR,
    bucket_by="user_id",
    lookup_by=_USER,
)
LIST_LOG = TableSpec("list_log", f"message_id bigint, {USER_LIST}")
HOURLY_TOTALS = TableSpec(
    "hourly_totals",
    "hour_start bigint, product_id bigint, rating_count bigint, score_sum double",
    key=("hour_start", "product_id"),
)
HOURLY_HOT_PRODUCTS = TableSpec(
    "hourly_hot_products",
    "hour_start bigint, list_rank int, product_id bigint, rating_count bigint, avg_score double",
    key=("hour_start", "list_rank"),
)
DAILY_MODEL_ERROR = TableSpec(
    "daily_model_error",
    "arrival_day int, rating_count bigint, scored_count bigint, squared_error double, rmse double",
    key=("arrival_day",),
)
