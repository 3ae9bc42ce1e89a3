"""Entity resolution: find customer IDs in the register that belong to the same person."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fechadia.functions.money import from_cents, sale_cents, sum_or_zero
from fechadia.functions.text import edit_zones, normalize_name, wildcard_key
from fechadia.operators.components import (
    find_connected_components,
    compress_links_locally,
)
from fechadia.operators.skew import lookup_join
from fechadia.storage.workspace import checkpoint_to_workspace

_EXACT_MATCH_KEYS = ["data_nascimento", "name"]


def link_matching_customers(register: DataFrame) -> DataFrame:
    """Return links connecting IDs with the same birth date and names within edit distance 1.

    Names are never compared pairwise. IDs with the same spelling link to the smallest such ID, and
    spellings that share a wildcard key link to the smallest ID for that key. Skew from a widely
    used placeholder birth date therefore adds no extra cost.
    """
    valid_customers = register.filter(
        F.col("cliente_id").isNotNull() & (F.col("data_nascimento") != "")
    )
    name = normalize_name(F.col("nome")).alias("name")
    normalized = checkpoint_to_workspace(
        valid_customers.select("cliente_id", "data_nascimento", name)
    )
    spellings = checkpoint_to_workspace(
        normalized.filter(F.col("name") != "")
        .groupBy(_EXACT_MATCH_KEYS)
        .agg(
            F.min("cliente_id").alias("first_id"), F.max("cliente_id").alias("last_id")
        )
    )
    shared_spellings = spellings.filter(F.col("first_id") < F.col("last_id"))
    exact_matches = lookup_join(
        normalized, shared_spellings, _EXACT_MATCH_KEYS, "inner"
    )
    links = exact_matches.select("cliente_id", "first_id", "data_nascimento")
    return compress_links_locally(
        links.union(_link_within_one_edit(spellings)), near="data_nascimento"
    )


def _link_within_one_edit(spellings: DataFrame) -> DataFrame:
    """Link spellings that share a birth date and are within edit distance 1.

    Wildcard keys are generated for one half of a name only if another spelling shares the other half.
    """
    name = F.col("name")
    zones = (
        spellings.select("*", F.inline(edit_zones(name)))
        .filter(F.col("first") <= F.col("last"))
        .withColumn("intact", F.xxhash64("data_nascimento", "intact"))
    )
    has_candidates = (F.count("*") > 1) & (F.max("replaced") == 1)
    blocking_keys = (
        zones.groupBy("intact")
        .agg(has_candidates.alias("promising"))
        .filter("promising")
    )
    keyed = (
        lookup_join(
            zones,
            checkpoint_to_workspace(blocking_keys.select("intact")),
            "intact",
            "semi",
        )
        .withColumn("kept", F.explode(F.sequence("first", "last")))
        .withColumn("key", wildcard_key(name, F.col("kept"), F.col("replaced")))
    )
    # Spellings that share a key differ by one character, so alphabet size bounds each window partition.
    min_id = F.min("first_id").over(Window.partitionBy("key", "data_nascimento"))
    links = keyed.select("first_id", min_id.alias("lowest"), "data_nascimento")
    return links.filter(F.col("lowest") < F.col("first_id"))


def resolve_customer_identities(register: DataFrame, sales: DataFrame) -> DataFrame:
    """Map each registered ID to the person's canonical (smallest) ID, ID count and sales total."""
    roots = find_connected_components(link_matching_customers(register)).toDF(
        "cliente_id", "root"
    )
    customer_totals = sales.groupBy("cliente_id").agg(
        F.sum(sale_cents()).alias("cents")
    )
    customer_ids = register.select("cliente_id").dropna().distinct()
    resolved = checkpoint_to_workspace(
        customer_ids.join(roots, "cliente_id", "left")
        .join(customer_totals, "cliente_id", "left")
        .select(
            "cliente_id", F.coalesce("root", "cliente_id").alias("person_id"), "cents"
        )
    )
    person_totals = resolved.groupBy("person_id").agg(
        F.count("*").alias("id_count"), sum_or_zero("cents").alias("person_cents")
    )
    return lookup_join(
        resolved, person_totals.filter(F.col("id_count") > 1), "person_id"
    ).select(
        "cliente_id",
        "person_id",
        F.coalesce("id_count", F.lit(1)).alias("id_count"),
        from_cents(F.coalesce("person_cents", "cents", F.lit(0))).alias("person_total"),
    )
