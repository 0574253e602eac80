"""Generate synthetic customers and flatten a nested catalog into products."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.draws import DEFAULT_SEED, RowRandom
from tillwise.operators.ordering import number_rows
from tillwise.schemas import PRICE_TYPE

FIRST_CUSTOMER_NUMBER = 1001

# Attribute values for synthetic customers. Tier weights are percentages.
GENDERS = ("Male", "Female")
REGIONS = (
    "NCR",
    "Cebu",
    "Davao",
    "Pampanga",
    "Laguna",
    "Batangas",
    "Iloilo",
    "Cagayan de Oro",
)
CHANNELS = ("Online", "In-Store", "Both")
TIER_WEIGHTS = {"Bronze": 40, "Silver": 30, "Gold": 20, "Platinum": 10}
SIGNUP_PERIOD = (date(2022, 1, 1), date(2023, 12, 31))

# Product categories in the sample catalog.
CATEGORIES = ["Electronics", "Fashion", "Home & Living", "Beauty", "Sports"]

_GIVEN_NAMES = """
    Alon Amihan Bayani Carmela Dalisay Diego Elena Felix Hiraya Imelda Jun Liwayway
    Marisol Nestor Paolo Rosario Sinag Tala Vicente Yumi
""".split()
_FAMILY_NAMES = """
    Abad Bautista Castillo Dimaano Espiritu Flores Galang Ilagan Lacson Macaraeg
    Navarro Ocampo Panganiban Quiambao Salonga Tolentino Umali Valdez Yap Zamora
""".split()

_ROWS_PER_TASK = 2_000_000


def generate_numbered_rows(spark: SparkSession, start: int, num_rows: int) -> DataFrame:
    """Generate consecutive ``number`` values, scaling the partition count with the row count."""
    if num_rows < 0:
        raise ValueError(f"cannot make {num_rows} rows")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(start, start + num_rows, numPartitions=num_partitions).toDF(
        "number"
    )


def synth_customers(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    """Generate a clean customer table. Emails include the customer number to keep them unique."""
    draws = RowRandom(seed, "number")
    name_options = {"given": _GIVEN_NAMES, "family": _FAMILY_NAMES}
    name_parts = [draws.choice(part, options) for part, options in name_options.items()]
    email_parts = [
        draws.choice(part, [o.lower() for o in options])
        for part, options in name_options.items()
    ]
    phone_parts = [draws.below(f"phone-{length}", 10**length) for length in (2, 3, 4)]
    return generate_numbered_rows(spark, FIRST_CUSTOMER_NUMBER, num_rows).select(
        F.concat(F.lit("CUST-"), "number").alias("customer_id"),
        F.concat_ws(" ", *name_parts).alias("full_name"),
        F.concat(F.concat_ws(".", *email_parts, "number"), F.lit("@example.com")).alias(
            "email"
        ),
        F.format_string("+63 9%02d %03d %04d", *phone_parts).alias("phone"),
        draws.choice("gender", GENDERS).alias("gender"),
        draws.choice("region", REGIONS).alias("region"),
        draws.choice("channel", CHANNELS).alias("channel"),
        draws.weighted("tier", TIER_WEIGHTS).alias("tier"),
        draws.day("signup", *SIGNUP_PERIOD).alias("signup_date"),
    )


def generate_sample_catalog(
    spark: SparkSession, products_per_category: int = 5
) -> DataFrame:
    """Build a small synthetic catalog for generating exports when no real catalog is available."""

    def build_entry(item_number: Column) -> Column:
        price = 299 + 100 * RowRandom(DEFAULT_SEED, "category", item_number).below(
            "price", 50
        )
        name = F.concat_ws(" ", "category", F.lit("item"), item_number)
        return F.struct(
            name.alias("product_name"), price.cast(PRICE_TYPE).alias("base_price")
        )

    categories_df = spark.range(1).select(
        F.posexplode(F.lit(CATEGORIES)).alias("shelf_no", "category")
    )
    item_numbers = F.sequence(F.lit(1), F.lit(products_per_category))
    return categories_df.withColumn("entries", F.transform(item_numbers, build_entry))


def flatten_catalog(catalog_df: DataFrame) -> DataFrame:
    """Explode entries into products, numbered from ``PROD-001`` by shelf, category and index."""
    entries_df = catalog_df.select(
        "shelf_no", "category", F.posexplode("entries").alias("index", "entry")
    )
    product_number = F.col("position").cast("string")
    padded_number = F.lpad(
        product_number, F.greatest(F.length(product_number), F.lit(3)), F.lit("0")
    )
    return number_rows(entries_df, entries_df.columns).rows.select(
        F.concat(F.lit("PROD-"), padded_number).alias("product_id"),
        "entry.product_name",
        "category",
        "entry.base_price",
    )
