"""Duplicate detection for hospitals that may be stored under multiple facility ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlake.functions.sql import exprs
from wardlake.functions.text import phone_digits
from wardlake.operators.components import connected_components
from wardlake.operators.joins import join_lookup
from wardlake.operators.staging import stage
from wardlake.schemas import HOSPITALS
from wardlake.sources.tables import read_table


def group_duplicates(hospitals: DataFrame) -> DataFrame:
    """Group hospitals linked, directly or transitively, by a ten-digit phone number or by address and zip code.

    To avoid pairwise comparisons, each contact is represented by its smallest facility id. A hospital only
    adds an edge to the graph if its two contacts have different representatives. Even a switchboard number
    shared by a third of all hospitals is therefore a single node.
    """
    # Each contact is an array-valued match key: [phone digits] or [address, zip code].
    phone = f"array({phone_digits('phone')})"
    address = "array(lower(trim(address)), lower(trim(zip_code)))"
    contacts = hospitals.selectExpr(
        "facility_id", f"explode(array({phone}, {address})) AS contact"
    )
    valid_contacts = contacts.filter("forall(contact, part -> part <> '')")

    contact_stats = valid_contacts.groupBy("contact").agg(
        *exprs("min(facility_id) AS first_id", "count(*) AS holders")
    )
    shared_contacts = join_lookup(
        valid_contacts, contact_stats.filter("holders > 1"), ["contact"]
    )
    edges = stage(
        shared_contacts.groupBy("facility_id").agg(
            *exprs("min(first_id) AS a", "max(first_id) AS b")
        )
    )

    labeled = join_lookup(
        edges.selectExpr("facility_id", "a AS node"),
        connected_components(edges),
        ["node"],
        "left",
    )
    members = labeled.selectExpr("facility_id", "coalesce(component, node) AS group_id")
    with_sizes = join_lookup(
        members,
        members.groupBy("group_id").agg(expr("count(*) AS group_size")),
        ["group_id"],
    )
    return hospitals.join(with_sizes, "facility_id", "left").selectExpr(
        "facility_id",
        "coalesce(group_id, facility_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def duplicate_hospital_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital with the smallest facility id and the size of its group of potential duplicates."""
    return group_duplicates(read_table(spark, data_dir, HOSPITALS))
