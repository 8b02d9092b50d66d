"""Entity resolution for names that differ only by case, punctuation or a single-character edit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from paperloom.functions.text import terms
from paperloom.operators.graph.components import connected_components
from paperloom.operators.groups import find_hot_keys, salted_join, with_group_stats
from paperloom.schemas import ENTITY_KEY
from paperloom.storage import materialize

_DIGEST_COLUMNS = ["high", "low"]


def entity_aliases(edges: DataFrame, min_fuzzy_length: int = 8) -> DataFrame:
    """Return each entity's canonical name (``preferred``) and the alias and document counts of its alias group.

    Names are normalized to their lowercase tokens. Within a category, two names are aliases if their normalized
    forms are equal, or are one edit apart and both at least ``min_fuzzy_length`` characters long. Aliases are
    grouped transitively, and the name that appears in the most documents is the group's canonical name.
    """
    nodes = materialize(
        edges.groupBy(*ENTITY_KEY)
        .agg(count_distinct("doc_id").alias("reach"))
        .sortWithinPartitions(*ENTITY_KEY)
        .withColumns(
            {
                "node": monotonically_increasing_id(),
                "form": array_join(terms("entity"), " "),
            }
        )
    )
    components = connected_components(
        _build_alias_links(nodes.filter("form != ''"), min_fuzzy_length)
    )
    group_id = coalesce("component", "node").alias("group")
    alias_groups = materialize(
        nodes.join(components, "node", "left").select(*ENTITY_KEY, "reach", group_id)
    )
    mentions = salted_join(
        edges,
        alias_groups,
        ENTITY_KEY,
        find_hot_keys(nodes, ENTITY_KEY, "reach"),
        ["doc_id"],
    )
    doc_counts = mentions.groupBy("group").agg(
        count_distinct("doc_id").alias("group_reach")
    )
    stats = {
        "preferred": F.min(
            when(isnotnull("entity"), struct(-col("reach"), "entity"))
        ).entity,
        "n_aliases": count("entity"),
        "n_documents": F.max("group_reach"),
    }
    with_stats = with_group_stats(
        alias_groups.unionByName(doc_counts, allowMissingColumns=True),
        ["group"],
        stats,
        ENTITY_KEY,
    )
    return with_stats.filter(isnotnull("entity")).select(*ENTITY_KEY, *stats)


def _build_alias_links(nodes: DataFrame, min_fuzzy_length: int) -> DataFrame:
    """Build the links between aliases, connecting each set of mutual aliases as a star rather than pairwise."""
    exact_matches = with_group_stats(
        nodes, ["category", "form"], {"first": F.min("node")}, ["node"]
    )
    forms = exact_matches.filter(
        (col("node") == col("first")) & (length("form") >= min_fuzzy_length)
    )
    # Forms that share a pattern differ in one character, so the alphabet size bounds each window partition.
    fuzzy_matches = _one_edit_patterns(forms).select(
        "node", F.min("node").over(Window.partitionBy(*_DIGEST_COLUMNS)).alias("first")
    )
    return (
        exact_matches.select("node", "first")
        .unionByName(fuzzy_matches)
        .filter("node != first")
        .distinct()
    )


def _one_edit_patterns(forms: DataFrame) -> DataFrame:
    """Return 128-bit digests of each normalized form with one wildcard inserted or substituted at each position.

    Two forms in a category share a pattern if and only if their edit distance is at most one. A digest is the XOR
    of the character hashes, with positions counted from the start before the wildcard and from the end after it.
    Two running XORs therefore produce all of a form's patterns in time linear in its length.
    """
    # Append a sentinel that never occurs in a form, so a wildcard can also be inserted after the last character.
    exploded_chars = posexplode(
        regexp_extract_all(concat("form", lit("$")), lit("(?s)."), 0)
    ).alias("pos", "letter")
    characters = forms.select(
        "node", "category", length("form").alias("length"), "form"
    ).select("*", exploded_chars)
    form_window = Window.partitionBy("node").orderBy("pos")

    def build_digests(digest_col: str) -> list[Column]:
        prefix_hash = xxhash64(lit(digest_col), "category", "letter", "pos")
        suffix_hash = xxhash64(
            lit(digest_col), "category", "letter", col("pos") - col("length") - 1
        )
        total_suffix_xor = bit_xor(suffix_hash).over(
            form_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        running_xor = bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(form_window)
        substitution_digest = total_suffix_xor.bitwiseXOR(running_xor).bitwiseXOR(
            prefix_hash
        )
        return [substitution_digest, substitution_digest.bitwiseXOR(suffix_hash)]

    digests = characters.select(
        "node", *(array(*build_digests(name)).alias(name) for name in _DIGEST_COLUMNS)
    )
    return digests.select("node", inline(arrays_zip(*_DIGEST_COLUMNS)))
