"""Entity resolution for company names and vacancy keys that do not match exactly.

Neither operator enumerates all pairs in a group. Records that share an attribute are linked to a
node for that attribute or to the lowest node that has it, and connected components resolve the
transitive matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.keys import fingerprint
from vacantia.functions.text import normalize_alphanumeric
from vacantia.operators.components import connected_components
from vacantia.operators.relational import join_lookup, filter_not_null
from vacantia.runtime.partitioning import ensure_parallelism
from vacantia.runtime.scratch import materialize
from vacantia.schemas import VACANCY_KEY

# Indonesian legal forms, which advertisers include in their names inconsistently.
LEGAL_FORMS = ("pt", "cv", "tbk")

# Shorter names that differ in one character are more likely two companies than a typo.
MIN_FUZZY_MATCH_LENGTH = 8


def group_reposts(staged: DataFrame) -> DataFrame:
    """Group vacancy keys that are reposts of the same vacancy.

    Keys from the same company are linked if they share a title or requirements text, ignoring
    case and punctuation. Each group is identified by its minimum key.
    """
    records = (
        filter_not_null(staged, *VACANCY_KEY)
        .select(*VACANCY_KEY, "qualifications")
        .distinct()
    )
    normalized = records.select(
        *VACANCY_KEY,
        normalize_alphanumeric("company").alias("advertiser"),
        normalize_alphanumeric("job_titles").alias("title"),
        normalize_alphanumeric("qualifications").alias("requirements"),
    )
    title_node, text_node = (
        F.when(
            F.isnotnull("advertiser") & F.isnotnull(name),
            fingerprint("advertiser", name),
        )
        for name in ("title", "requirements")
    )
    # Keys with the same normalized company and title share a node, so they need no edge.
    nodes = normalized.select(
        *VACANCY_KEY,
        "advertiser",
        F.coalesce(title_node, fingerprint(*VACANCY_KEY)).alias("node"),
        text_node.alias("text"),
    )
    nodes = materialize(nodes, "repost-traits")
    edges = filter_not_null(nodes, "text").selectExpr(
        "advertiser", "node AS a", "text AS b"
    )
    keys = nodes.select(*VACANCY_KEY, "node").distinct()
    first_key = F.min(F.struct(*VACANCY_KEY)).alias("first_key")
    return _assign_groups(
        keys, connected_components(edges, near="advertiser"), first_key
    ).select(
        *VACANCY_KEY,
        F.col("first_key.job_titles").alias("group_title"),
        F.col("first_key.company").alias("group_company"),
        "group_size",
    )


def group_company_names(staged: DataFrame) -> DataFrame:
    """Map each company name to a canonical name, the most frequent spelling in its group.

    Names are linked if they match after normalizing case, punctuation and legal form, or if the
    normalized names are long enough for fuzzy matching and have an edit distance of one.
    """
    names = (
        filter_not_null(staged, "company")
        .groupBy("company")
        .agg(F.count_distinct("ingest_id").alias("sightings"))
        .withColumn("core", normalize_company_name("company"))
        .withColumn("node", F.nvl2("core", fingerprint("core"), fingerprint("company")))
    )
    names = materialize(names, "company-names")
    components = connected_components(_single_edit_edges(names))
    most_frequent = F.min_by("company", F.struct(-F.col("sightings"), "company"))
    grouped = _assign_groups(
        names, components, most_frequent.alias("canonical_company")
    )
    return grouped.select("company", "canonical_company", "group_size")


def normalize_company_name(name: Column | str) -> Column:
    """Normalize a name to lowercase alphanumerics without legal forms, or null if none remain."""
    legal_form_pattern = f"(?<![a-z0-9])(?:{'|'.join(LEGAL_FORMS)})(?![a-z0-9])"
    return normalize_alphanumeric(
        F.regexp_replace(F.lower(name), legal_form_pattern, "")
    )


def _single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges connecting sufficiently long normalized names with an edit distance of one.

    Two names are one edit apart if and only if they share a pattern in which a wildcard replaces
    one character or is inserted at one position. The alphabet limits each pattern to 37 names.
    """
    length = F.length("core")
    long_names = ensure_parallelism(
        names.select("node", "core").filter(length >= MIN_FUZZY_MATCH_LENGTH)
    )
    pattern_groups = (
        long_names.withColumn("covered", F.explode(F.lit([0, 1])))
        .withColumn(
            "at", F.explode(F.sequence(F.lit(1), length + 1 - F.col("covered")))
        )
        .groupBy(fingerprint(F.overlay("core", F.lit("?"), "at", "covered")))
        .agg(F.collect_set("node").alias("nodes"))
    )
    edges = pattern_groups.select(
        F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")
    )
    return edges.filter(F.col("a") != F.col("b"))


def _assign_groups(
    members: DataFrame, components: DataFrame, representative: Column
) -> DataFrame:
    """Add each group's ``representative`` and ``group_size``. Isolated nodes are singletons."""
    labeled = join_lookup(members, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
    labeled = materialize(labeled, "group-members")
    groups = labeled.groupBy("component").agg(
        representative, F.count("*").alias("group_size")
    )
    return join_lookup(labeled, groups, ["component"])
