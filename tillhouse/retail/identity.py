"""Identity resolution: find the client ids that belong to the same person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, trim

from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.text import ascii_lower
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.tables import Source, read_table


def client_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group client ids that are transitively linked by a shared email address or loyalty code.

    Both are trimmed before matching, and emails are compared case-insensitively (ASCII only).
    `person_id` is the minimum client id in the group.
    """
    clients = read_table(spark, source, "clients").where(all_not_null("id"))
    email = ascii_lower(trim("email"))
    match_keys = clients.select(
        "id", posexplode(array(email, trim("loyalty_code"))).alias("kind", "trait")
    ).where(col("trait") != "")
    # Linking to the minimum id per match key connects its clients with only one edge each.
    min_ids = match_keys.groupBy("kind", "trait").agg(F.min("id").alias("first_id"))
    edges = lookup_join(match_keys, min_ids, ["kind", "trait"]).select("id", "first_id")
    components = connected_components(clients.select("id").distinct(), edges)
    components = components.toDF("client_id", "person_id")
    group_sizes = components.groupBy("person_id").agg(count("*").alias("group_size"))
    return lookup_join(components, group_sizes, "person_id")


CLIENT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE traits AS MATERIALIZED (
    SELECT id, 'email' AS kind,
           translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS trait
    FROM shoppers
    UNION SELECT id, 'code', trim(loyalty_code, ' ') FROM shoppers
), links AS MATERIALIZED (
    SELECT DISTINCT a.id AS one, b.id AS other FROM traits a JOIN traits b USING (kind, trait)
    WHERE trait <> '' AND a.id <> b.id
), connected (client_id, reached) AS (
    SELECT id, id FROM shoppers WHERE id IS NOT NULL
    UNION SELECT client_id, other FROM connected JOIN links ON one = reached
)
SELECT client_id, min(reached) AS person_id, count(*) AS group_size
FROM connected GROUP BY client_id
"""
