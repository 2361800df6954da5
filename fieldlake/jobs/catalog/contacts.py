"""Build discovery record contacts from dataset contributors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.text import lower_first
from fieldlake.jobs.discovery.records import POINT_OF_CONTACT
from fieldlake.operators.ordered import number_rows
from fieldlake.settings import DEFAULT_PUBLISHER, Publisher


def build_contact_table(
    contributions: DataFrame, publisher: Publisher = DEFAULT_PUBLISHER
) -> DataFrame:
    """Return one row per contribution and role, numbered by name within each dataset and role.

    ``contact_key`` is the role for the first contact, then ``role_2``, ``role_3`` and so on.
    National portals require a point of contact that reaches the institute, so the first one uses
    the publisher's email. Datasets with contributors but no point of contact get a placeholder
    with an empty name.
    """
    roles = F.split(F.regexp_replace("roles", r"^\{+|\}+\z", ""), ",")
    contributor_roles = contributions.select(
        "*", F.explode(roles).alias("listed_role")
    ).select(
        "dataset_id",
        lower_first(F.col("listed_role")).alias("role"),
        F.expr("last_name || ', ' || first_name AS individual_name"),
        "contribution_id",
        "email",
    )
    placeholder_contacts = (
        contributor_roles.groupBy("dataset_id")
        .agg(F.bool_or(F.col("role") == POINT_OF_CONTACT).alias("has_contact"))
        .where("NOT has_contact")
        .selectExpr(
            "dataset_id",
            f"'{POINT_OF_CONTACT}' AS role",
            "'' AS individual_name",
            "1 AS role_order",
        )
    )
    sort_keys = [F.asc_nulls_last("individual_name"), "contribution_id"]
    numbered = number_rows(
        contributor_roles, ["dataset_id", "role"], sort_keys, "role_order"
    )
    contact_key = F.expr("if(role_order = 1, role, role || '_' || role_order)")
    return numbered.unionByName(placeholder_contacts, allowMissingColumns=True).select(
        "dataset_id",
        "role",
        F.col("role_order").cast("int"),
        contact_key.alias("contact_key"),
        "individual_name",
        F.lit(publisher.organization).alias("organization"),
        F.when(contact_key == POINT_OF_CONTACT, publisher.email)
        .otherwise(F.col("email"))
        .alias("email"),
    )
