"""The manifest against one built row by row."""

from hashlib import sha256

from pyspark.sql import functions as F

from meteoflux.llm import merkle


def _digest(values):
    return sha256("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values).encode()).hexdigest()


def _tree(nodes):
    """Root and, for each node, the other children of its run at each level."""
    siblings, owners = [[] for _ in nodes], [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        above, over = [], []
        for first in range(0, len(nodes), 3):
            run = nodes[first : first + 3]
            for at in range(len(run)):
                for leaf in owners[first + at]:
                    siblings[leaf] += run[:at] + run[at + 1 :]
            above.append(sha256("".join(run).encode()).hexdigest())
            over.append([leaf for owner in owners[first : first + 3] for leaf in owner])
        nodes, owners = above, over
    return nodes[0], siblings


def _expected(rows):
    sources = sorted({row[3] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for source in sources:
        leaves = sorted((row[0] is not None, row[0] or 0, _digest([row[0], row[3], row[2], row[4], row[1]])) for row in rows if row[3] == source)
        trees.append((leaves, *_tree([leaf for _, _, leaf in leaves])))
    root, outer = _tree([subroot for _, subroot, _ in trees])
    return sorted(
        (leaf, subroot, root, "".join(inner + rest))
        for (leaves, subroot, siblings), rest in zip(trees, outer, strict=True)
        for (_, _, leaf), inner in zip(leaves, siblings, strict=True)
    )


def _check(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    found = merkle.verify_rows(table.withColumn("node", F.lit(1))).collect()
    assert sorted((row.leaf, row.subroot, row.root, "".join(row.proof).replace("*", "")) for row in found) == _expected(rows)
    assert all(row.verified and row.folded_root == row.root for row in found)


def test_odd_rows(spark):
    rows = [(number, f"text\n{number}", "en", f"s{number % 5}", number) for number in range(40)]
    rows += [(None, None, None, None, None), (7, "é", "en", None, 1), (7, "é", "en", None, 1), (3, "", "", "", 0), (90, "x", None, "\U0001f600", 1), (91, "x", None, "￿", 1)]
    _check(spark, rows)


def test_sources_of_several_blocks(spark):
    _check(spark, [(number, "x", "en", "small" if number % 10 == 0 else "large", 1) for number in range(2 * merkle.BLOCK + 2_500)])


def test_changed_rows_do_not_verify(spark, documents):
    rows = documents(["one\ntwo", "three", None]).selectExpr("*", "'en' AS lang", "1 AS n_chars", "replace(text, '\n') AS arrived")
    assert {row.doc_id: row.verified for row in merkle.verify_rows(rows, {"text": "arrived"}).collect()} == {0: False, 1: True, 2: True}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert merkle.verify_rows(empty).collect() == []
