"""Merkle manifests: one root hash for a dataset and an inclusion proof for every row.

Each row is hashed to a leaf. Within a group, such as a language, leaves are sorted by key. Each
sibling group (`run`) of `arity` consecutive nodes is hashed to a parent, level by level, until only
the group's subroot remains. The subroots, sorted by group, are combined into the root the same way.
Given the root, a single row can be verified from its proof without access to any other row.

On each level, a node's siblings are read with lag and lead, bounded by its slot and the size of its
sibling group, and the first sibling computes the parent hash. Each window partition holds a fixed
number of whole sibling groups, so a group of any size is distributed across the cluster. Texts are
read once and never shuffled, and a row's full proof is only assembled in the task that emits it.

Hashes are lowercase hex SHA-256 strings, and nodes are concatenated in that form.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from belfry.llm.texts import unpack_row
from belfry.operators.joins import union_all
from belfry.operators.sequences import with_row_numbers
from belfry.scratch import materialize

_RUNS_PER_WINDOW = 8
_RESULT_COLUMNS = ("leaf", "leaf_index", "subroot", "root", "proof")
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class ManifestLayout:
    """The columns that a manifest covers and the shape of its tree.

    Attributes:
        fields: The columns hashed into each leaf, in order.
        bulky: Large columns among `fields` that are omitted from the manifest.
        group: The column that partitions rows into subtrees.
        key: The column that sorts the leaves of a subtree in ascending order.
        arity: The maximum number of children per node.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    bulky: tuple[str, ...] = ("text",)
    group: str = "lang"
    key: str = "doc_id"
    arity: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2:
            raise ValueError("arity must be at least 2")


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Add `leaf`, `leaf_index`, `subroot`, `root` and `proof` columns, and drop `layout.bulky`.

    A proof has one step per level from leaf to root, holding the concatenated `left` and `right`
    siblings of the row's ancestor. A sibling group of one node is still hashed, giving a step with
    no siblings. A group's only leaf is itself the subroot, and a single subroot is itself the root.

    A null field hashes differently from any value, and texts are hashed without truncation. The
    null group and null keys sort first. Ties on the key are broken by leaf hash, and each duplicate
    row gets its own leaf. Empty input gives empty output. Other columns pass through unless their
    names collide with a result column.
    """
    return unpack_row(
        _build_proofs(_leaves(docs, layout), layout.arity), *_RESULT_COLUMNS
    )


def verify_rows(
    rows: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Verify each row's fields and `proof` against its trusted `root`, without a shuffle.

    Adds `folded_root`, the root recomputed from the row and its proof, and `verified`, which is
    true if it matches `root`. Rows with a null proof or root fail verification.
    """
    return _with_verification(rows, leaf_hash(*map(col, layout.fields)))


def verify_copies(
    docs: DataFrame, copy_col: str, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Build the manifest and verify the struct of fields in `copy_col`, as `verify_rows` would.

    Each copy is hashed in the same pass as its original and is replaced in the output by its hash,
    `copy_leaf`. A null copy is treated as a struct whose fields are all null.
    """
    copy_leaf = leaf_hash(*(col(copy_col)[name] for name in layout.fields))
    manifest = build_manifest(
        docs.withColumn("copy_leaf", copy_leaf).drop(copy_col), layout
    )
    return _with_verification(manifest, col("copy_leaf"))


def leaf_hash(*fields: Column) -> Column:
    """Hash the fields, serializing each as `<UTF-8 length>:<value>`, or `-` if null."""
    texts = (field.cast("string") for field in fields)
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return _hash(*(coalesce(text, lit("-")) for text in prefixed))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root by hashing `leaf` with the siblings of each proof step in turn."""
    return aggregate(
        proof, leaf, lambda node, step: _hash(step["left"], node, step["right"])
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof into one digest, level by level and from left to right."""
    steps = transform(proof, lambda step: concat(step["left"], step["right"]))
    return _hash(array_join(steps, ""))


def _hash(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def _with_verification(rows: DataFrame, leaf: Column) -> DataFrame:
    recomputed = rows.withColumn("folded_root", fold_proof(leaf, col("proof")))
    return recomputed.withColumn(
        "verified", expr("coalesce(folded_root = root, false)")
    )


def _leaves(docs: DataFrame, layout: ManifestLayout) -> DataFrame:
    """Build the leaf level of every `tree`: each `node` with its `position` among `width` nodes."""
    row_cols = (
        col(f"`{name.replace('`', '``')}`") for name in docs.drop(*layout.bulky).columns
    )
    hashed = docs.select(
        struct(*row_cols).alias("row"),
        col(layout.group).alias("tree"),
        col(layout.key).alias("key"),
        leaf_hash(*map(col, layout.fields)).alias("node"),
        monotonically_increasing_id().alias("repeat"),
    )
    # The `repeat` tiebreaker lets a heavily duplicated row be numbered across several tasks.
    return _number_nodes(
        materialize(hashed, "merkle-leaves"), ["key", "node", "repeat"]
    )


def _number_nodes(nodes: DataFrame, order: list[str]) -> DataFrame:
    return with_row_numbers(nodes, ["tree"], order).selectExpr(
        "tree", "position - 1 as position", "group_size as width", "node", "row"
    )


def _build_proofs(leaves: DataFrame, arity: int) -> DataFrame:
    """Compute the subroots and root bottom-up, then propagate the proofs down to the leaves."""
    levels = _build_levels(leaves, arity)
    subroots = union_all(
        level.filter("width = 1").selectExpr(
            "0 as tree",
            "tree as key",
            "node",
            f"struct(tree, {height} as height) as row",
        )
        for height, level in enumerate(levels)
    )
    upper_levels = _build_levels(_number_nodes(subroots, ["key"]), arity)
    root = upper_levels[-1].select(
        "tree",
        lit(len(upper_levels) - 1).alias("height"),
        struct(
            col("node").alias("root"), array().cast(_PROOF_SCHEMA).alias("proof")
        ).alias("path"),
    )
    subroot_paths = _propagate_paths(upper_levels, root, arity).select(
        "row.*", col("path").withField("subroot", col("node")).alias("path")
    )
    leaf_paths = _propagate_paths(
        levels, materialize(subroot_paths, "merkle-subroots"), arity
    )
    return leaf_paths.selectExpr(
        "row", "node as leaf", "position as leaf_index", "path.*"
    )


def _build_levels(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """Return `nodes` and the materialized levels above them. Each tree ends at a single node."""
    max_width = nodes.agg(F.max("width")).first()[0] or 1
    levels, siblings = [nodes], _siblings(arity)
    while max_width > 1:
        children = _with_window_id(
            _with_sibling_groups(levels[-1].filter("width > 1"), arity)
        )
        first_children = children.withColumn("step", siblings).filter("slot = 0")
        parents = first_children.select(
            "tree",
            col("run").alias("position"),
            expr(f"(width + {arity - 1}) div {arity} as width"),
            _hash(col("node"), col("step.right")).alias("node"),
        )
        levels.append(materialize(parents, "merkle-level"))
        max_width = -(-max_width // arity)
    return levels


def _propagate_paths(
    levels: list[DataFrame], roots: DataFrame, arity: int
) -> DataFrame:
    """Return the bottom level with each node's `path`, given each root's `path` and `height`.

    Each parent is sorted directly before its children, and its path is forward-filled to them. One
    shuffle per level therefore gives a node both its siblings and the rest of its proof.
    """
    siblings = _siblings(arity)
    parent_path = col("above")
    running_window = _node_window_spec().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inherited_path = last("path", ignorenulls=True).over(running_window)
    child_path = parent_path.withField(
        "proof", concat(array("step"), parent_path["proof"])
    )
    node_paths = None
    for height, level in reversed(list(enumerate(levels))):
        # A root has no parent, so it inherits its path unchanged from a placeholder parent row.
        parents = roots.filter(col("height") == height).selectExpr(
            "tree", "0L as run", "path"
        )
        if node_paths is not None:
            parents = parents.union(node_paths.select("tree", "position", "path"))
        node_paths = (
            _with_window_id(union_all([_with_sibling_groups(level, arity), parents]))
            .withColumns({"step": siblings, "above": inherited_path})
            .filter("slot is not null")
            .withColumn(
                "path", when(col("width") > 1, child_path).otherwise(parent_path)
            )
        )
    return node_paths


def _with_sibling_groups(nodes: DataFrame, arity: int) -> DataFrame:
    return nodes.selectExpr(
        "*",
        f"position div {arity} as run",
        f"position % {arity} as slot",
        f"least({arity}, width - position + position % {arity}) as run_length",
    )


def _with_window_id(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("window", expr(f"run div {_RUNS_PER_WINDOW}"))


def _node_window_spec() -> WindowSpec:
    return Window.partitionBy("tree", "window").orderBy("run", "slot")


def _siblings(arity: int) -> Column:
    """Return a struct of a node's concatenated `left` and `right` sibling hashes."""
    slot = col("slot")
    offsets = range(1, arity)
    window = _node_window_spec()
    lags = (
        when(slot >= offset, lag("node", offset).over(window))
        for offset in reversed(offsets)
    )
    leads = (
        when(slot + offset < col("run_length"), lead("node", offset).over(window))
        for offset in offsets
    )
    return struct(
        concat_ws("", *lags).alias("left"), concat_ws("", *leads).alias("right")
    )
