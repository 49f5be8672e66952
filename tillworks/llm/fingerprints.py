"""Merkle tree fingerprints of documents, using only built-in column functions.

The leaves are newline-delimited paragraphs. A section hashes the hashes of consecutive paragraphs,
and the root hashes the section hashes. Equal roots therefore imply equal texts, and only sections
that differ need to be expanded to locate an edit. Each paragraph also stores fast 64-bit hashes of
its clauses, so most of it still matches after a small edit.

A section ends after a blank paragraph or one whose hash starts with 0 or 1. Boundaries are
content-defined rather than positional, so inserting a paragraph does not change later sections.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    flatten,
    get,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    shiftleft,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.llm.expressions import let, total

# Inner nodes truncate their SHA-256 to 128 bits; the root keeps the full digest.
NODE_HEX_DIGITS = 32
SECTION_BOUNDARY_THRESHOLD = "2"

# A clause includes its closing punctuation and trailing spaces, or its newline.
CLAUSE_PATTERN = "[^.,;:!?。，\n]*[.,;:!?。，\n ]+"

# `tree_similarity` packs each clause into one integer: length in these low bits, hash in the rest.
LENGTH_BITS = 31


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return (doc_id, tree) for each row of `docs`, where `tree` is the text's `merkle_tree`.

    Rows with null or duplicate ids are kept, and equal texts produce equal trees. Other columns
    are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", merkle_tree("text").alias("tree"))


def merkle_tree(text: ColumnOrName) -> Column:
    """Build the Merkle tree of `text` as a (root, sections) struct.

    Sections contain `paragraphs`, which contain `clauses`. Each of these nodes has a `hash` and a
    `length` in code points, including one newline per paragraph. Null is treated as an empty
    string, which yields a single empty paragraph. Runtime is linear in the text length.
    """

    def with_root(sections: Column) -> Column:
        root = sha2(concat(lit("root:"), array_join(sections["hash"], "")), 256)
        return struct(root.alias("root"), sections.alias("sections"))

    paragraphs = split(coalesce(as_column(text), lit("")), "\n")
    return let(
        let(transform(paragraphs, _build_paragraph_node), _split_sections), with_root
    )


def tree_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the length-weighted Dice similarity of two trees' clause sets, from 0 to 1.

    Duplicate clauses within a text are counted once, and order is ignored.
    """

    def distinct_clauses(tree: Column) -> Column:
        # Pack into integers: Spark's set functions hash integers but compare structs pairwise.
        def pack_clause(clause: Column) -> Column:
            return shiftleft(clause["hash"], LENGTH_BITS) + clause["length"]

        clauses = flatten(flatten(tree["sections"]["paragraphs"])["clauses"])
        return array_distinct(transform(clauses, pack_clause))

    def sum_lengths(packed: Column) -> Column:
        return total(
            transform(packed, lambda clause: clause.bitwiseAND(2**LENGTH_BITS - 1))
        )

    def dice_score(pair: Column) -> Column:
        return (
            2
            * sum_lengths(array_intersect(pair[0], pair[1]))
            / sum_lengths(flatten(pair))
        )

    def compare_trees(trees: Column) -> Column:
        same_root = trees[0]["root"] == trees[1]["root"]
        return when(same_root, 1.0).otherwise(
            let(transform(trees, distinct_clauses), dice_score)
        )

    return let(array(left, right), compare_trees)


def locate_edits(
    before: DataFrame, after: DataFrame, by_clause: bool = False
) -> DataFrame:
    """Diff two (doc_id, tree) tables and return the removed and added paragraphs.

    Rows are (doc_id, change, section, start, end). `change` is `removed`, with offsets into the old
    text, or `added`, with offsets into the new text. Offsets are zero-based code points, and `end`
    is exclusive. Documents with equal roots and sections present in both versions are skipped.
    With `by_clause`, changed paragraphs are expanded and their changed clauses are returned.

    Only non-null ids present in both tables are compared. Rows are deduplicated by id, keeping
    the lowest root hash. Paragraphs that only moved are not reported.
    """

    def deduplicate_trees(trees: DataFrame, alias: str) -> DataFrame:
        return trees.groupBy("doc_id").agg(min_by("tree", "tree.root").alias(alias))

    def tag_tree(change: str, tree_col: str) -> Column:
        return struct(lit(change).alias("change"), col(tree_col).alias("node"))

    pairs = deduplicate_trees(before, "old").join(
        deduplicate_trees(after, "new"), "doc_id"
    )
    roots = (
        pairs.filter(col("old.root") != col("new.root"))
        .select(
            "doc_id",
            inline(array(tag_tree("removed", "old"), tag_tree("added", "new"))),
        )
        .withColumn("start", lit(0))
    )
    end = col("start") + col("node.length")
    sections = _expand_unmatched_nodes(roots, "sections").withColumnRenamed(
        "place", "section"
    )
    paragraphs = _expand_unmatched_nodes(sections, "paragraphs").withColumn(
        "line_end", end - 1
    )
    edits = _expand_unmatched_nodes(paragraphs, "clauses") if by_clause else paragraphs
    clamped_end = least(end, "line_end").alias("end")
    return edits.select("doc_id", "change", "section", "start", clamped_end)


def _node_hash(level: str, content: Column) -> Column:
    return substring(sha2(concat(lit(f"{level}:"), content), 256), 1, NODE_HEX_DIGITS)


def _build_node(digest: Column, length: Column, *children: Column) -> Column:
    return struct(digest.alias("hash"), length.alias("length"), *children)


def _build_paragraph_node(text: Column) -> Column:
    clauses = regexp_extract_all(concat(text, lit("\n")), lit(CLAUSE_PATTERN), 0)
    nodes = transform(
        clauses, lambda clause: _build_node(xxhash64(clause), F.length(clause))
    )
    return _build_node(
        _node_hash("paragraph", text), F.length(text) + 1, nodes.alias("clauses")
    )


def _build_section_node(paragraphs: Column) -> Column:
    digest = _node_hash("section", array_join(paragraphs["hash"], ""))
    return _build_node(
        digest, total(paragraphs["length"]), paragraphs.alias("paragraphs")
    )


def _split_sections(paragraphs: Column) -> Column:
    def get_boundary(paragraph: Column, index: Column) -> Column:
        is_boundary = (paragraph["length"] == 1) | (
            paragraph["hash"] < SECTION_BOUNDARY_THRESHOLD
        )
        return when(is_boundary | (index == size(paragraphs) - 1), index + 1)

    def split_at(boundaries: Column) -> Column:
        def slice_section(end: Column, index: Column) -> Column:
            start = coalesce(get(boundaries, index - 1), lit(0))
            return F.slice(paragraphs, start + 1, end - start)

        return transform(transform(boundaries, slice_section), _build_section_node)

    return let(array_compact(transform(paragraphs, get_boundary)), split_at)


def _expand_unmatched_nodes(nodes: DataFrame, child_field: str) -> DataFrame:
    """Explode `child_field` and keep the children that have no match in the other version.

    Each child gets its index (`place`) and offset (`start`). Duplicate hashes are matched in order.
    """
    sibling_window = Window.partitionBy("doc_id", "change", "start").orderBy("place")
    hash_window = Window.partitionBy("doc_id", "change", "hash").orderBy("start")
    length = col("node.length")
    return (
        nodes.select(
            *nodes.drop("node", "place").columns,
            posexplode(f"node.{child_field}").alias("place", "node"),
        )
        .withColumn("start", col("start") + F.sum(length).over(sibling_window) - length)
        .withColumn("hash", col("node.hash"))
        .withColumn("repeat", row_number().over(hash_window))
        .withColumn(
            "versions", count("*").over(Window.partitionBy("doc_id", "hash", "repeat"))
        )
        .filter(col("versions") == 1)
    )
