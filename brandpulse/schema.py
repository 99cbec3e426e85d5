"""Declared schemas, keys and constraints of the ten-table campaign model.

Every table is read under an explicit ``StructType`` so that a file with a
drifted physical type fails fast instead of being silently inferred. Ids are
64-bit; money is exact decimal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "platforms": _schema(("platform_id", L), ("platform_name", S)),
    "parent_companies": _schema(
        ("company_id", L), ("company_name", S), ("founding_date", D),
        ("registration_number", S)),
    "brands": _schema(
        ("brand_id", L), ("brand_name", S), ("company_id", L), ("industry", S)),
    "products": _schema(("product_id", L), ("product_name", S), ("brand_id", L)),
    "creators": _schema(
        ("creator_id", L), ("creator_name", S), ("niche", S),
        ("follower_count", I), ("post_count", I), ("creator_handle", S)),
    "creator_platforms": _schema(("creator_id", L), ("platform_id", L)),
    "campaigns": _schema(
        ("campaign_id", L), ("brand_id", L), ("product_id", L),
        ("campaign_name", S), ("campaign_type", S), ("campaign_goal", S),
        ("start_date", D), ("end_date", D), ("budget", T.DecimalType(12, 2))),
    "collaborations": _schema(
        ("collaboration_id", L), ("campaign_id", L), ("creator_id", L),
        ("content_type", S), ("payment_amount", T.DecimalType(10, 2))),
    "collaboration_platforms": _schema(("collaboration_id", L), ("platform_id", L)),
    "performance_metrics": _schema(
        ("collaboration_id", L), ("platform_id", L), ("metric_date", D),
        ("impressions", I), ("unique_reach", I), ("clicks", I), ("likes", I),
        ("shares", I), ("comments", I), ("leads", I), ("conversions", I),
        ("revenue_generated", T.DecimalType(12, 2)), ("is_verified", B),
        ("lead_quality_score", I), ("loaded_at", T.TimestampType())),
}

# Parents before children: the order in which loading settles tables.
TABLES: tuple[str, ...] = (
    "platforms", "parent_companies", "brands", "products", "creators",
    "creator_platforms", "campaigns", "collaborations",
    "collaboration_platforms", "performance_metrics",
)

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "platforms": ("platform_id",),
    "parent_companies": ("company_id",),
    "brands": ("brand_id",),
    "products": ("product_id",),
    "creators": ("creator_id",),
    "creator_platforms": ("creator_id", "platform_id"),
    "campaigns": ("campaign_id",),
    "collaborations": ("collaboration_id",),
    "collaboration_platforms": ("collaboration_id", "platform_id"),
    "performance_metrics": ("collaboration_id", "platform_id", "metric_date"),
}

# Declared unique constraints besides the primary key.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "platforms": (("platform_name",),),
    "brands": (("brand_name", "company_id"),),
}

# Columns that exist in the raw feed only; stored tables drop them.
RAW_ONLY_COLUMNS: dict[str, tuple[str, ...]] = {
    "parent_companies": ("registration_number",),
    "creators": ("creator_handle",),
}

# Explicit NOT NULL columns (primary-key columns are required as well).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "platforms": ("platform_name",),
    "parent_companies": ("company_name",),
    "brands": ("brand_name", "company_id"),
    "products": ("product_name", "brand_id"),
    "campaigns": ("brand_id", "campaign_name"),
    "collaborations": ("campaign_id", "creator_id"),
    "performance_metrics": ("metric_date",),
}

# Values of columns that a delivery may leave out.
DEFAULTS: dict[str, dict[str, object]] = {"performance_metrics": {"is_verified": True}}

# Declared VARCHAR lengths, in characters.
MAX_LENGTHS: dict[str, tuple[tuple[str, int], ...]] = {
    "platforms": (("platform_name", 50),),
    "parent_companies": (("company_name", 100),),
    "brands": (("brand_name", 100), ("industry", 80)),
    "products": (("product_name", 100),),
    "creators": (("creator_name", 100), ("niche", 80)),
    "campaigns": (("campaign_name", 150), ("campaign_type", 80),
                  ("campaign_goal", 80)),
    "collaborations": (("content_type", 80),),
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("brands", "company_id", "parent_companies", "company_id"),
    ForeignKey("products", "brand_id", "brands", "brand_id"),
    ForeignKey("campaigns", "brand_id", "brands", "brand_id"),
    ForeignKey("campaigns", "product_id", "products", "product_id"),
    ForeignKey("creator_platforms", "creator_id", "creators", "creator_id"),
    ForeignKey("creator_platforms", "platform_id", "platforms", "platform_id"),
    ForeignKey("collaborations", "campaign_id", "campaigns", "campaign_id"),
    ForeignKey("collaborations", "creator_id", "creators", "creator_id"),
    ForeignKey("collaboration_platforms", "collaboration_id", "collaborations",
               "collaboration_id"),
    ForeignKey("collaboration_platforms", "platform_id", "platforms", "platform_id"),
    ForeignKey("performance_metrics", "collaboration_id", "collaborations",
               "collaboration_id"),
    ForeignKey("performance_metrics", "platform_id", "platforms", "platform_id"),
)


def stored_columns(table: str) -> list[str]:
    """Columns a stored (loaded or cleaned) table keeps, in schema order."""
    drop = set(RAW_ONLY_COLUMNS.get(table, ()))
    return [f.name for f in SCHEMAS[table].fields if f.name not in drop]


# Campaign goals and, for each, the campaign types and content types it
# permits (spellings as the model defines them, before case repair).
GOAL_RULES: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "Awareness": (("Sponsored Post", "Brand Ambassador", "Paid Partnership"),
                  ("Reel", "Story", "Video", "Post")),
    "Reach": (("Sponsored Post", "Paid Partnership", "Boosted Content"),
              ("Reel", "Video", "Post", "Story")),
    "Engagement": (("Giveaway", "Challenge", "Interactive Post", "Sponsored Post"),
                   ("Reel", "Story", "Live", "Post", "Challenge")),
    "Lead Generation": (("Affiliate", "Discount Code", "Sign-up Drive"),
                        ("Post", "Story", "Blog", "Reel")),
    "Conversion": (("Affiliate", "Product Review", "Limited Offer", "Discount Code"),
                   ("Product Review", "Reel", "Video", "Blog", "Post")),
}

GOALS: tuple[str, ...] = tuple(GOAL_RULES)

# Industries that suit each creator niche (used to score lead quality).
NICHE_INDUSTRIES: dict[str, tuple[str, ...]] = {
    "Beauty": ("Beauty", "Health", "Fashion"),
    "Fitness": ("Fitness", "Health", "Food & Beverage"),
    "Gaming": ("Gaming", "Tech"),
    "Food": ("Food & Beverage", "Health"),
    "Travel": ("Travel", "Fashion", "Food & Beverage"),
    "Fashion": ("Fashion", "Beauty"),
    "Tech": ("Tech", "Gaming"),
    "Lifestyle": ("Beauty", "Fashion", "Health", "Food & Beverage"),
}
