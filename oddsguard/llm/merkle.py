"""Document fingerprints as Merkle trees of paragraphs and sections, using only built-in functions.

Leaves are the SHA-256 of each paragraph (one line of text). A section hashes its leaves and the root hashes its
sections, with a distinct prefix per node type. Equal roots imply equal texts. When roots differ, only sections with
different hashes need to be compared to find the edits.

Sections use content-defined chunking: a section ends at an empty line, or at a paragraph whose hash is below a
threshold (about one in eight). Boundaries depend only on content, so an insertion leaves all other sections unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.binding import bind_once, once
from oddsguard.llm.corpus import text_or_empty, unwrap_rows, wrap_rows

# Two of the sixteen possible leading hex digits sort below this threshold.
_SECTION_END = "2"


def _node_hash(node_type: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{node_type}:"), content), 256)


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of `root` and `sections`. Null is treated as an empty string, which has one empty paragraph.

    Each section has a `hash`, the zero-based index of its `first` paragraph, and `paragraphs`, each with a `hash` and
    a length in code points, `n_chars`.
    """

    def build_leaf(paragraph: Column) -> Column:
        return F.struct(
            _node_hash("paragraph", paragraph).alias("hash"),
            F.length(paragraph).alias("n_chars"),
        )

    def build_sections(leaves: Column) -> Column:
        def is_section_end(position: Column) -> Column:
            leaf = F.get(leaves, position - 1)
            return (
                (position == F.size(leaves))
                | (leaf["n_chars"] == 0)
                | (leaf["hash"] < _SECTION_END)
            )

        def build_section(start: Column, stop: Column) -> Column:
            section_leaves = F.slice(leaves, start + 1, stop - start)
            digest = _node_hash("section", F.array_join(section_leaves["hash"], ""))
            return F.struct(
                digest.alias("hash"),
                start.alias("first"),
                section_leaves.alias("paragraphs"),
            )

        return bind_once(
            F.filter(F.sequence(F.lit(1), F.size(leaves)), is_section_end),
            lambda stops: F.transform(
                stops,
                lambda stop, i: build_section(
                    F.coalesce(F.get(stops, i - 1), F.lit(0)), stop
                ),
            ),
        )

    def build_tree(sections: Column) -> Column:
        return F.struct(
            _node_hash("document", F.array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        )

    return bind_once(
        bind_once(
            F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), build_leaf),
            build_sections,
        ),
        build_tree,
    )


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add or replace `tree`, the Merkle tree of the full `text`, and `fingerprint`, its root hash.

    Rows are processed independently, without a shuffle, so duplicate rows get equal trees and empty input produces
    empty output. Null is treated as an empty string, and text may be any length. All other columns are preserved.
    """
    with_tree = wrap_rows(docs, text=text_or_empty()).select(
        "row", once(tree=build_merkle_tree(F.col("text")))
    )
    return unwrap_rows(
        with_tree.withColumn("fingerprint", F.col("tree.root")), "tree", "fingerprint"
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the weighted Dice similarity of two trees: 1 only for equal texts, 0 if they share no paragraph.

    Each distinct paragraph is weighted by its length in code points plus one for the newline. The root has weight 1.
    """

    def get_leaf_keys(merkle_tree: Column) -> Column:
        leaves = F.flatten(merkle_tree["sections"]["paragraphs"])
        return F.transform(
            leaves, lambda leaf: F.concat_ws(":", leaf["n_chars"], leaf["hash"])
        )

    def sum_weights(leaf_keys: Column) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            leaf_keys,
            zero,
            lambda acc, key: acc + F.substring_index(key, ":", 1).cast("long") + 1,
        )

    total_weight = (
        sum_weights(F.array_distinct(get_leaf_keys(tree)))
        + sum_weights(F.array_distinct(get_leaf_keys(other)))
        + 2
    )
    shared_weight = sum_weights(
        F.array_intersect(get_leaf_keys(tree), get_leaf_keys(other))
    )
    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        2 * shared_weight / total_weight
    )


def find_edited_paragraphs(tree: Column, original: Column) -> Column:
    """Return the zero-based indices of paragraphs in `tree` that are new since `original`. Swap the two for deletions.

    Only sections with no match in the other tree are compared. Text that has only moved does not count as new.
    """

    def get_candidates(source_tree: Column, other_tree: Column) -> Column:
        def index_leaves(section: Column) -> Column:
            return F.transform(
                section["paragraphs"],
                lambda leaf, i: F.struct(
                    leaf["hash"].alias("hash"), (section["first"] + i).alias("number")
                ),
            )

        return F.flatten(
            F.transform(
                _find_unmatched_nodes(source_tree["sections"], other_tree["sections"]),
                index_leaves,
            )
        )

    edited = bind_once(
        get_candidates(tree, original),
        lambda leaves: _find_unmatched_nodes(leaves, get_candidates(original, tree)),
    )["number"]
    return F.when(
        tree["root"] == original["root"], F.array().cast("array<int>")
    ).otherwise(F.sort_array(edited))


def _find_unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the nodes whose hash is not in `other_nodes`. A single sort avoids quadratic time on long texts."""

    def build_entry(node: Column, index: Column) -> Column:
        return F.struct(node["hash"].alias("hash"), index.alias("n"))

    def filter_unmatched(sorted_entries: Column) -> Column:
        def is_run_boundary(index: Column) -> Column:
            return ~F.get(sorted_entries, index)["hash"].eqNullSafe(
                F.get(sorted_entries, index - 1)["hash"]
            )

        def flatten_unmatched_runs(bounds: Column) -> Column:
            runs = F.transform(
                bounds,
                lambda start, i: F.slice(
                    sorted_entries, start + 1, F.get(bounds, i + 1) - start
                ),
            )
            return F.flatten(F.filter(runs, lambda run: run[0]["n"] >= 0))

        return bind_once(
            F.filter(F.sequence(F.lit(0), F.size(sorted_entries)), is_run_boundary),
            flatten_unmatched_runs,
        )

    # Entries from `other_nodes` get index -1, so they sort first within a run of equal hashes.
    entries = F.concat(
        F.transform(nodes, build_entry),
        F.transform(other_nodes, lambda node: build_entry(node, F.lit(-1))),
    )
    return F.transform(
        bind_once(F.sort_array(entries), filter_unmatched),
        lambda entry: F.get(nodes, entry["n"]),
    )
