"""Transformations for owners and their pets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    size,
    sort_array,
    struct,
)

from leashline.operators.joins import splittable
from leashline.operators.ordering import number_rows


def find_owners_without_pets(owners: DataFrame, pets: DataFrame) -> DataFrame:
    """Return contact details for owners with no registered pets."""
    owner_ids_with_pets = pets.select(col("owner_id").alias("user_id")).distinct()
    return owners.join(owner_ids_with_pets, "user_id", "left_anti").select(
        "user_id", "name", "email", "zip", "joined_at"
    )


def collect_pets_per_owner(owners: DataFrame, pets: DataFrame) -> DataFrame:
    """Return each owner's sorted pet ids and pet count.

    An owner's pet ids are collected into a single array, which must fit in one row. If the data is
    skewed so that one account may own a large share of all pets, use `paginate_pets`.
    """
    pet_lists = pets.groupBy(col("owner_id").alias("user_id")).agg(
        sort_array(collect_list("pet_id")).alias("ids")
    )
    pet_ids = coalesce("ids", array())
    joined = owners.join(pet_lists, "user_id", "left")
    return joined.select(
        "user_id",
        pet_ids.alias("pet_ids"),
        size(pet_ids).cast("long").alias("pet_count"),
    )


def paginate_pets(owners: DataFrame, pets: DataFrame, page_size: int = 10) -> DataFrame:
    """Split each owner's sorted pet ids into numbered pages to keep row size bounded."""
    indexed = number_rows(
        pets.select(col("owner_id").alias("user_id"), "pet_id"), ["user_id", "pet_id"]
    ).rows
    offsets = (
        indexed.groupBy("user_id")
        .agg(F.min("row_index").alias("start"))
        .join(owners, "user_id", "left_semi")
    )
    page = floor((col("row_index") - col("start")) / page_size) + 1
    # Grouping by a struct forces a shuffle by page; otherwise Spark reuses the join's partitioning by owner.
    pages = indexed.join(splittable(offsets), "user_id").groupBy(
        struct("user_id", page.alias("page")).alias("key")
    )
    return pages.agg(sort_array(collect_list("pet_id")).alias("pet_ids")).select(
        "key.*", "pet_ids"
    )
