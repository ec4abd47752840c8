"""Detect duplicate contacts that represent the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.operators.components import connected_components
from dealwright.operators.skew import skew_safe_join
from dealwright.sources.files import materialize

_MIN_PHONE_LENGTH = 7


def find_duplicate_groups(contacts: DataFrame) -> DataFrame:
    """Group contacts into connected components linked by shared email addresses or phone numbers.

    The group id is its smallest contact id. Each contact is linked only to the smallest id sharing its match key,
    so the edge count stays linear rather than quadratic, even if a million contacts share a switchboard number.
    """
    # Email keys contain an @ and phone keys contain only digits, so the two types cannot collide.
    match_keys = (
        contacts.selectExpr(
            "id",
            "trim(lower(email)) AS email",
            "regexp_replace(phone, '[^0-9]', '') AS digits",
        )
        .selectExpr(
            "id",
            f"stack(2, if(contains(email, '@'), email, NULL), if(length(digits) >= {_MIN_PHONE_LENGTH}, digits, NULL)) "
            "AS key",
        )
        .filter("key IS NOT NULL")
    )
    key_stats = match_keys.groupBy("key").agg(
        F.expr("min(id) AS first_id"), F.expr("count(*) AS holders")
    )
    shared_keys = materialize(key_stats.filter("holders > 1").drop("holders"))
    members = connected_components(
        skew_safe_join(
            match_keys, shared_keys, ["key"], "inner", spread_by=["id"]
        ).drop("key")
    )

    members = members.toDF("contact_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.expr("count(*) + 1 AS group_size"))
    grouped = skew_safe_join(
        members, group_sizes, ["group_id"], "inner", spread_by=["contact_id"]
    ).unionByName(group_sizes.selectExpr("*", "group_id AS contact_id"))
    return (
        contacts.selectExpr("id AS contact_id")
        .join(grouped, "contact_id", "left")
        .selectExpr(
            "contact_id",
            "coalesce(group_id, contact_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
