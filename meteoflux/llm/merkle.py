"""Merkle manifest: one digest for a whole dataset, and for every row the proof that it is part of it.

The rows of a source form a tree in the order of their ids, and the roots of all sources form the
tree above. Trees are worked on in blocks of a few thousand neighbouring nodes. A block is first
reduced to one node; the few nodes left are treated the same way until one is left. Each row then
meets what its block needs from outside, so that a source of any size is spread over many tasks.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.llm.stored import stored

FANOUT = 3
BLOCK_LEVELS = 8
BLOCK = FANOUT**BLOCK_LEVELS
PART_ROWS = 50_000  # rows that are sorted in one task
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
OWN = "*"  # the place of the node itself among its siblings


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and itself, or a dash if it is null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def parent(children: str) -> str:
    """Digest of the node over these concatenated digests."""
    return sha256(children.encode()).hexdigest()


def fold(node: str, proof: list[str]) -> str:
    """The root that follows from a node and the siblings of each level."""
    for level in proof:
        node = parent(level.replace(OWN, node))
    return node


def _levels(nodes: list[str], size: int) -> tuple[list[list[str]], str]:
    """Siblings of every node, level by level, and the node that a block of a tree of `size` nodes comes to."""
    levels = []
    for _ in range(BLOCK_LEVELS):
        if size <= 1:
            break
        runs = [nodes[first : first + FANOUT] for first in range(0, len(nodes), FANOUT)]
        levels.append(["".join([*run[:at], OWN, *run[at + 1 :]]) for run in runs for at in range(len(run))])
        nodes = [parent("".join(run)) for run in runs]
        size = -(-size // FANOUT)
    return levels, nodes[0]


def _proofs(nodes: list[str], size: int) -> list[list[str]]:
    """Siblings of each node up to the top of its block."""
    levels, _ = _levels(nodes, size)
    return [[level[at // FANOUT**up] for up, level in enumerate(levels)] for at in range(len(nodes))]


def _reduced(nodes: pd.DataFrame) -> pd.DataFrame:
    """One node for a whole block."""
    nodes = nodes.sort_values("place")
    first, size = nodes.iloc[0], int(nodes["size"].iloc[0])
    top = _levels(nodes["node"].tolist(), size)[1]
    return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]], "size": [-(-size // BLOCK)], "node": [top]})


def _extended(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The nodes of a block with their proofs, which go on with the one that the block has from above."""
    nodes = nodes.sort_values("place")
    beyond = above.iloc[0]
    proofs = [[*proof, *beyond["proof"]] for proof in _proofs(nodes["node"].tolist(), int(nodes["size"].iloc[0]))]
    return nodes[["tree", "place", "node"]].assign(proof=proofs, top=beyond["top"])


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows (with a column tree) with their place in the order of their tree, their block, and the tree's size."""
    parts = max(1, -(-rows.count() // PART_ROWS))
    in_order = rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    in_order = stored(in_order.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "manifest")
    sizes = in_order.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return _in_blocks(in_order.join(sizes, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _with_proofs(nodes: DataFrame) -> DataFrame:
    """Tree, place and node with the proof up to the tree's top, for any number of nodes."""
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "place", "node", F.array().cast("array<string>").alias("proof"), F.col("node").alias("top"))
    tops = _in_blocks(stored(nodes.groupBy("tree", "block").applyInPandas(_reduced, "tree string, place long, size long, node string"), "manifest"))
    above = _with_proofs(tops).withColumnRenamed("place", "block")
    schema = "tree string, place long, node string, proof array<string>, top string"
    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(_extended, schema)


def _checked(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The rows of a block with their proofs, and the root that each received row leads to."""
    leaves = leaves.sort_values("place")
    beyond = above.iloc[0]
    proofs = [[*proof, *beyond["proof"]] for proof in _proofs(leaves["node"].tolist(), int(leaves["size"].iloc[0]))]
    folded = [fold(node, proof) for node, proof in zip(leaves["received"], proofs, strict=True)]
    found = leaves[["doc_id", "node"]].rename(columns={"node": "leaf"})
    return found.assign(subroot=beyond["subroot"], root=beyond["root"], proof=proofs, folded_root=folded)


def verify_rows(documents: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Build the manifest of the documents and check every row, as received, against it.

    documents needs doc_id, source, lang, n_chars and text. `received` names, for any of these, the
    column that holds its value as it arrived elsewhere; without it a row is checked as it is.

    Returns one row per input row: doc_id; leaf, the row's digest; subroot, that of its source; root,
    that of the dataset; proof, for each level from leaf to root the digests of the siblings in order,
    with `*` in the node's own place; folded_root, computed from the received row and the proof; and
    verified, whether it equals the root. Nulls are values of their own, also as source or doc_id, and
    come first; rows of equal doc_id follow the order of their digests. An empty table gives no rows.
    """
    received = received or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # null first, then by bytes
    leaf = row_digest(*(F.col(name) for name in FIELDS))
    arrived = row_digest(*(F.col(received.get(name, name)) for name in FIELDS))
    leaves = _numbered(documents.select("doc_id", tree.alias("tree"), leaf.alias("node"), arrived.alias("received")), "doc_id", "node")

    tops = leaves.groupBy("tree", "block").applyInPandas(_reduced, "tree string, place long, size long, node string")
    in_source = stored(_with_proofs(_in_blocks(stored(tops, "manifest"))), "manifest")
    sources = in_source.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("node"))
    numbered = stored(_numbered(sources, "source"), "manifest")
    over_sources = _with_proofs(numbered).join(numbered.select("place", "source"), "place")
    over_sources = over_sources.select(F.col("source").alias("tree"), F.col("proof").alias("rest"), F.col("top").alias("root"))
    outer = in_source.join(over_sources, "tree").select(
        "tree", F.col("place").alias("block"), F.concat("proof", "rest").alias("proof"), F.col("top").alias("subroot"), "root"
    )
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, leaf string, subroot string, root string, proof array<string>, folded_root string"
    checked = leaves.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(_checked, schema)
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
