"""Entity resolution for technician IDs that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.components import connected_components
from millwright.operators.lookup import lookup, with_group_totals

# Shorter numbers are extensions or placeholders and cannot identify a person.
MIN_PHONE_DIGITS = 8


def people(technicians_df: DataFrame) -> DataFrame:
    """Cluster technician IDs by shared email or phone, and return each with its cluster's smallest ID and size.

    Matching is transitive and uses every staged version of a record. IDs that share a contact are linked to the
    smallest of them rather than pairwise, so the edge count stays linear even if thousands share a switchboard number.
    """
    email = F.lower(F.trim("email_corporativo"))
    phone = F.regexp_replace("telefone", "[^0-9]", "")
    valid_contacts = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    with_id_df = technicians_df.dropna(subset=["id"])
    contacts_df = with_id_df.select(
        "id", F.explode(valid_contacts).alias("contact")
    ).dropna()

    edges_df = with_group_totals(contacts_df, ["contact"], first_id=F.min("id")).select(
        "id", "first_id"
    )
    aliases_df = connected_components(edges_df).toDF("tecnico_id", "person_id")
    resolved_df = (
        with_id_df.select(F.col("id").alias("tecnico_id"))
        .distinct()
        .join(aliases_df, "tecnico_id", "left")
        .withColumn("person_id", F.coalesce("person_id", "tecnico_id"))
    )
    with_counts_df = lookup(
        resolved_df, aliases_df.groupBy("person_id").count(), ["person_id"]
    )
    return with_counts_df.select(
        "tecnico_id", "person_id", (F.zeroifnull("count") + 1).alias("group_size")
    )
