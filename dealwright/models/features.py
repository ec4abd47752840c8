"""Feature engineering for the deal models, using attributes available at deal creation."""

from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from dealwright.operators.skew import skew_safe_join

# Hashing categorical features avoids collecting a vocabulary and handles unseen values.
_HASH_BUCKETS = 2**14
_CATEGORICAL_COLUMNS = (
    "type_id",
    "category_id",
    "source_id",
    "utm_source",
    "assigned_by_id",
    "company_type",
    "industry",
)

# Numeric features are scaled to about -2..2 so they can share one regularization penalty with categorical features.
_AMOUNT_FEATURES = {
    "amount": "if(opportunity > 0, log10(opportunity) - 5, 0)",
    "has_amount": "int(opportunity > 0)",
}


def with_deal_features(
    deals: DataFrame,
    companies: DataFrame,
    numeric_features: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a ``features`` vector built from deal and company attributes and optional SQL ``numeric_features``.

    Null numeric values become 0. Columns that leak the outcome, such as stage and close date, are excluded.
    """
    company_attributes = companies.selectExpr(
        "id AS company_id", "company_type", "industry"
    )
    feature_exprs = {
        **{
            f"feature_{name}": f"coalesce(string({name}), '')"
            for name in _CATEGORICAL_COLUMNS
        },
        **{
            f"feature_{name}": f"coalesce(double({sql}), 0)"
            for name, sql in (_AMOUNT_FEATURES | dict(numeric_features or {})).items()
        },
    }
    enriched_deals = skew_safe_join(
        deals, company_attributes, ["company_id"], "left", spread_by=["id"]
    ).selectExpr("*", *[f"{sql} AS {name}" for name, sql in feature_exprs.items()])
    hasher = FeatureHasher(
        inputCols=list(feature_exprs), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return hasher.transform(enriched_deals).drop(*feature_exprs)
