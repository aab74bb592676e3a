"""Map businesses to category buckets by their first listed category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from propensity.delivery.tables import KEY, SCHEMAS
from propensity.functions.text import first_item
from propensity.operators.joins import enrich_with_dimension
from propensity.sources.frames import local_frame

FOOD = "Food&Beverage"
OTHER = "other"

# Indicator column name for each bucket.
BUCKET_FLAGS = {
    FOOD: "category_food_beverage",
    "Beauty and lifestyle": "category_beauty_lifestyle",
    "Nightlife": "category_nightlife",
    "Services and appliances": "category_services_appliances",
    "Health": "category_health",
    OTHER: "category_other",
}

# Indicator columns for the three buckets used in segment reports.
MAIN_FLAGS = (
    "category_food_beverage",
    "category_beauty_lifestyle",
    "category_nightlife",
)

# Default mapping, used when no rules table is provided. Earlier buckets take precedence, as
# "Local Services" appears twice. Names are matched exactly, including the misspelled "Vegeterian".
DEFAULT_BUCKETS = {
    FOOD: (
        "American",
        "American (New)",
        "American (Traditional)",
        "Asian Fusion",
        "Bakeries",
        "Barbeque",
        "Breakfast & Brunch",
        "Burgers",
        "Cafes",
        "Canadian (New)",
        "Caterers",
        "Chicken Wings",
        "Chinese",
        "Coffee & Tea",
        "Delis",
        "Desserts",
        "Diners",
        "Fast Food",
        "Food",
        "Greek",
        "Grocery",
        "Hotels",
        "Ice Cream & Frozen Yogurt",
        "Indian",
        "Italian",
        "Japanese",
        "Juice Bars & Smoothies",
        "Korean",
        "Local Flavor",
        "Mediterranean",
        "Mexican",
        "Middle Eastern",
        "Pizza",
        "Restaurants",
        "Salad",
        "Sandwiches",
        "Seafood",
        "Specialty Food",
        "Steakhouses",
        "Sushi Bars",
        "Thai",
        "Vegeterian",
        "Vietnamese",
    ),
    "Beauty and lifestyle": (
        "Accessories",
        "Active Life",
        "Barbers",
        "Beauty & Spas",
        "Body Shops",
        "Car Dealers",
        "Car Rental",
        "Car Wash",
        "Cosmetics & Beauty Supply",
        "Day Spas",
        "Dry Cleaning & Laundry",
        "Eyelash Service",
        "Eyewear & Opticians",
        "Fashion",
        "Fitness & Instruction",
        "Furniture Stores",
        "Gyms",
        "Hair Removal",
        "Hair Salons",
        "Hair Stylists",
        "Home & Garden",
        "Home Cleaning",
        "Home Services",
        "Hotels & Travel",
        "Jewelry",
        "Laundry Services",
        "Local Services",
        "Massage",
        "Massage Therapy",
        "Men's Clothing",
        "Mobile Phones",
        "Nail Salons",
        "Optometrists",
        "Pet Groomers",
        "Pet Stores",
        "Shoe Stores",
        "Shopping",
        "Skin Care",
        "Sporting Goods",
        "Waxing",
        "Women's Clothing",
    ),
    "Nightlife": (
        "Arts & Entertainment",
        "Bars",
        "Beer",
        "Event Planning & Services",
        "Lounges",
        "Nightlife",
        "Pubs",
        "Venues & Event Spaces",
    ),
    "Services and appliances": (
        "Auto Parts & Supplies",
        "Auto Repair",
        "Contractors",
        "Convenience Stores",
        "Discount Store",
        "Electronics",
        "Financial Services",
        "Heating & Air Conditioning/HVAC",
        "Landscaping",
        "Local Services",
        "Plumbing",
        "Professional Services",
        "Real Estate Services",
        "Tires",
    ),
    "Health": (
        "Dentists",
        "Doctors",
        "Drugstores",
        "Health & Medical",
        "Medical Centers",
        "Pet Services",
        "Pets",
        "Veterinarians",
    ),
}


def default_rules(spark: SparkSession) -> DataFrame:
    """Return `DEFAULT_BUCKETS` as a ``category_bucket`` table."""
    rules = [
        (category, bucket)
        for bucket, categories in DEFAULT_BUCKETS.items()
        for category in categories
    ]
    rule_rows = [(rule_id, *rule) for rule_id, rule in enumerate(rules, start=1)]
    return local_frame(spark, rule_rows, SCHEMAS["category_bucket"])


def with_bucket(business: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``first_category`` and the ``bucket`` of its lowest matching rule id, or `OTHER`."""
    bucket_lookup = rules.groupBy(col("category").alias("first_category")).agg(
        min_by("bucket", "rule_id").alias("bucket")
    )
    categorized_df = business.withColumn("first_category", first_item("categories"))
    enriched_df = enrich_with_dimension(
        categorized_df, bucket_lookup, ["first_category"], spread_by=KEY
    )
    return enriched_df.fillna({"bucket": OTHER})
