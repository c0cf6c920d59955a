"""Build a Merkle manifest of a corpus, with an inclusion proof for every document.

Each source has a tree over its documents, and a top-level tree combines the sources' *subroots*
into the corpus *root*. Given a trusted root, any document can be verified from its proof alone.

Proofs are assembled by pointer jumping (Wyllie, 1979). Each node stores the sibling hashes on its
path to an ancestor, initially its parent. A self-join appends that ancestor's segment, doubling the
path length, until every path reaches the root. No node points to a leaf, so leaves only take part
in the last jump, after the shuffle. Texts are hashed map-side and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import helper_name, sort_by_field, with_struct_fields
from shelfrank.operators.groups import LargeGroups
from shelfrank.shuffles import join_skewed
from shelfrank.sources.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_BYTES = 32
# Per-source trees are named "+<source>", or "" for a null source, so this name cannot collide.
TREE_OF_SOURCES = "sources"


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Return the hex SHA-256 of the concatenated fields.

    Each field is encoded as ``<UTF-8 byte length>:<value>``, or as ``-`` if null.
    """

    def encode_field(field: str) -> Column:
        value = F.col(field).cast("string")
        length_prefixed = F.concat(
            F.octet_length(value).cast("string"), F.lit(":"), value
        )
        return F.coalesce(length_prefixed, F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def _concat_with_siblings(step: Column, node: Column) -> Column:
    return F.concat(F.lower(F.hex(step["left"])), node, F.lower(F.hex(step["right"])))


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Compute the Merkle root from a leaf hash and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: F.sha2(_concat_with_siblings(step, node), 256)
    )


def proof_to_hex(proof: Column | str = "proof") -> Column:
    """Concatenate a proof's sibling hashes as hex, bottom-up and left to right."""
    return F.array_join(
        F.transform(proof, lambda step: _concat_with_siblings(step, F.lit(""))), ""
    )


def _build_tree_levels(
    nodes: DataFrame, order: list[str], fan_out: int
) -> list[DataFrame]:
    """Build the parent levels above materialized ``nodes`` (``tree``, ``id``, ``digest``).

    Each parent holds consecutive ``children``. An ``is_summit`` row wraps the root of its tree.
    """
    trees, levels = LargeGroups("tree"), []
    nodes = trees.with_running(nodes, order, F.lit(1), "count")
    nodes = nodes.withColumn("position", F.col("count") - 1)
    is_tree_root = (F.col("position") == 0) & (F.size("children") == 1)
    child_digests = F.array_join("children.digest", "")
    while not levels or not nodes.isEmpty():
        grouped = nodes.select(
            "tree",
            F.expr(f"position DIV {fan_out}").alias("position"),
            F.struct("position", "id", "digest").alias("child"),
        ).groupBy("tree", "position")
        parents = grouped.agg(
            sort_by_field(F.collect_list("child"), "position").alias("children")
        )
        levels.append(
            materialize(
                parents.withColumns(
                    {
                        "id": F.struct(
                            "tree", F.lit(len(levels)).alias("level"), "position"
                        ),
                        "is_summit": is_tree_root,
                        "digest": F.when(is_tree_root, child_digests).otherwise(
                            F.sha2(child_digests, 256)
                        ),
                    }
                ),
                "level",
            )
        )
        nodes = levels[-1].filter("NOT is_summit")
    return levels


def _initial_proof_segments(parents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each child with the ``proof`` and tree roots (``summits``) up to its ``ancestor``.

    ``ancestor`` is null for the corpus root.
    """
    is_corpus_root = F.col("is_summit") & (F.col("tree") == TREE_OF_SOURCES)
    child_digests = F.unhex(F.array_join("children.digest", "")).alias("run")
    start = F.col("index") * DIGEST_BYTES
    step = F.struct(
        F.substring("run", 1, start).alias("left"),
        F.substr("run", start + DIGEST_BYTES + 1).alias("right"),
    )
    exploded_children = F.posexplode("children").alias("index", "child")
    return (
        parents.select("*", child_digests)
        .select("*", exploded_children)
        .select(
            "child.id",
            "child.digest",
            F.when(~is_corpus_root, F.col("id")).alias("ancestor"),
            F.array_compact(F.array(F.when(~F.col("is_summit"), step))).alias("proof"),
            F.array_compact(F.array(F.when(F.col("is_summit"), F.col("digest")))).alias(
                "summits"
            ),
            *extra_cols,
        )
    )


def _select_next_segments(segments: DataFrame, key: str) -> DataFrame:
    next_segment = F.struct("ancestor", "proof", "summits").alias("onward")
    return segments.select(F.col("id").alias(key), next_segment)


def _extend_proofs(segments: DataFrame) -> DataFrame:
    return segments.withColumns(
        {
            "ancestor": F.col("onward.ancestor"),
            **{name: F.concat(name, f"onward.{name}") for name in ("proof", "summits")},
        }
    ).drop("onward")


def _jump(segments: DataFrame) -> DataFrame:
    """Extend each segment that has not reached the root with its ancestor's segment.

    The more skewed the join key, the fewer distinct ancestors there are. They are materialized so
    that Spark can broadcast them if they are small, and otherwise split the hot keys.
    """
    is_complete = F.col("ancestor").isNull()
    pending = segments.filter(~is_complete)
    join_keys = pending.select("ancestor").distinct()
    ancestors = materialize(
        _select_next_segments(segments, "ancestor").join(join_keys, "ancestor"),
        "ancestors",
    )
    extended = _extend_proofs(join_skewed(pending, ancestors, "ancestor"))
    return materialize(segments.filter(is_complete).unionByName(extended), "segments")


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fan_out: int = 16
) -> DataFrame:
    """Replace ``text`` with the row's ``leaf``, ``proof``, source ``subroot`` and corpus ``root``.

    Each source's leaves are sorted by ``doc_id``. Every ``fan_out`` consecutive nodes (possibly
    fewer in the last group) are combined into the SHA-256 of their hex digests until one node
    remains. Subroots are combined the same way, in byte order of their sources. A proof lists the
    ``left`` and ``right`` siblings at each level.

    Null sources and ids sort first, and a null field hashes differently from an empty one. Ties on
    id are broken by leaf hash, and duplicate rows each get a leaf. Texts are never truncated.
    Columns outside ``fields`` are kept but not hashed. A source does not need to fit in one task.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    leaves = docs.select(
        F.coalesce(
            F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")
        ).alias("tree"),
        "doc_id",
        leaf_hash(fields).alias("digest"),
        F.monotonically_increasing_id().alias("tie"),
        F.struct("*").dropFields("text").alias("id"),
    )
    levels = _build_tree_levels(
        materialize(leaves, "leaves"), ["doc_id", "digest", "tie"], fan_out
    )
    source_roots = (
        level.filter("is_summit").select("id", "digest") for level in levels
    )
    subroots = reduce(DataFrame.union, source_roots).withColumn(
        "tree", F.lit(TREE_OF_SOURCES)
    )
    leaf_parents, *upper_levels = *levels, *_build_tree_levels(
        subroots, ["id.tree"], fan_out
    )

    segments = _initial_proof_segments(reduce(DataFrame.union, upper_levels)).drop(
        "digest"
    )
    for _ in range((len(upper_levels) - 1).bit_length()):
        segments = _jump(segments)
    paths = _extend_proofs(
        _initial_proof_segments(
            leaf_parents.join(_select_next_segments(segments, "id"), "id"), "onward"
        )
    )

    name = helper_name("entry")
    entry = F.expr(
        "struct(digest AS leaf, proof, summits[0] AS subroot, summits[1] AS root)"
    )
    return with_struct_fields(
        paths.select("id.*", entry.alias(name)), F.col(name)
    ).drop(name)


def find_differences(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify a corpus against a trusted ``root`` and return the mismatches, if any.

    Each row has a ``doc_id`` and ``leaf`` with their counts in the corpus (``n_found``) and among
    the verified manifest entries (``n_proven``). A modified document appears twice, once as missing
    and once as added. A manifest entry altered to match it fails verification and is not counted.
    """
    actual = docs.select(
        "doc_id", leaf_hash(fields).alias("leaf"), F.lit(True).alias("is_found")
    )
    verified = manifest.filter(compute_root_from_proof("leaf") == root).select(
        "doc_id", "leaf", F.lit(False)
    )
    counts = (
        actual.union(verified)
        .groupBy("doc_id", "leaf")
        .agg(
            F.count_if("is_found").alias("n_found"),
            F.count_if(~F.col("is_found")).alias("n_proven"),
        )
    )
    return counts.filter("n_found != n_proven")
