"""Entity resolution for agency codes and names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.text import blank_to_null, name_key
from rollbook.operators.components import find_connected_components
from rollbook.operators.joins import null_safe_join
from rollbook.operators.similarity import find_similar_pairs


@storage.settled
def alias_groups(applications: DataFrame, agents: DataFrame) -> DataFrame:
    """Return each agency code with the minimum code and the size of its alias group.

    Groups are connected components: codes ever used with the same name are linked transitively.
    """
    edges = storage.stage(
        _collect_agency_mentions(applications, agents)
        .distinct()
        .select(
            blank_to_null("code").alias("agent_code"), name_key("name").alias("name")
        )
        .filter(F.col("agent_code").isNotNull())
    )
    components = find_connected_components(edges, "agent_code", "name").toDF(
        "agent_code", "group_code"
    )
    group_sizes = components.groupBy("group_code").agg(F.count("*").alias("group_size"))
    return null_safe_join(components, group_sizes, ["group_code"])


@storage.settled
def similar_names(applications: DataFrame, agents: DataFrame) -> DataFrame:
    """Return pairs of agency names within edit distance 2, with each name's occurrence count."""
    name_counts = storage.stage(
        _collect_agency_mentions(applications, agents)
        .groupBy("name")
        .count()
        .groupBy(name_key("name").alias("name"))
        .agg(F.sum("count").alias("rows"))
    )
    return (
        find_similar_pairs(name_counts, "name")
        .toDF("name_a", "name_b", "distance")
        .join(name_counts.toDF("name_a", "rows_a"), "name_a")
        .join(name_counts.toDF("name_b", "rows_b"), "name_b")
        .select("name_a", "name_b", "distance", "rows_a", "rows_b")
    )


def _collect_agency_mentions(applications: DataFrame, agents: DataFrame) -> DataFrame:
    """Return the raw `code` and `name` of every agency reference in the two extracts."""

    def build_mention(code_column: str, name_column: str):
        return F.struct(
            F.col(code_column).alias("code"), F.col(name_column).alias("name")
        )

    record_mentions = F.array(
        build_mention("assisting_code", "assisting_name"),
        build_mention("agent_code_post_app", "post_app_agent"),
    )
    return agents.select(F.inline(record_mentions)).union(
        applications.select("agency_code", "agency_name")
    )
