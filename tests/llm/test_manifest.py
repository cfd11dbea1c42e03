"""Test the manifest against a reference Merkle tree. Documents and modifications are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, isnull

from tallyforge.llm.butterfly import TreeShape, compute_root_from_proof
from tallyforge.llm.manifest import Manifest, build_manifest
from tallyforge.llm.queries import integrity_report
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.frames import assert_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fanout):
    proofs, stride = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // stride, fanout)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, stride = [digest(*group) for group in groups], stride * fanout
    return nodes[0], proofs


def reference_merkle_proofs(rows, fanout=8):
    """Yield `(row, subroot, root, proof)` for each row."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        rows_by_lang[row[2] is not None, (row[2] or "").encode()].append(row)
    groups = [rows_by_lang[key] for key in sorted(rows_by_lang)]
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, group)), fanout) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        yield from (
            (row, subroot, root, proof + subroot_proof)
            for row, proof in zip(group, proofs)
        )


def reference_report(rows, modify_row):
    for row, subroot, root, proof in reference_merkle_proofs(rows):
        computed_root = leaf_of(modify_row(row))
        for before, after in proof:
            computed_root = digest(before, computed_root, after)
        siblings_digest = digest(*map("".join, proof))
        yield row[0], leaf_of(
            row
        ), subroot, root, siblings_digest, computed_root, computed_root == root


def make_documents(counts_by_lang):
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        (n * n * (-1) ** n, "web", lang, 6, f"Text {n}") for n, lang in enumerate(langs)
    ]


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(8, 1), TreeShape(2, 1), TreeShape(3, 2)], ids=str
)
def test_proofs_match_reference_tree_across_partition_sizes(spark, shape):
    sizes = 1, 2, 3, 7, 8, 9, 10, 28, 63, 64, 65, 73, 512, 513, 600
    rows = make_documents({f"lang {size}": size for size in sizes})
    proofs = build_manifest(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), shape=shape
    ).proofs()
    computed_root = compute_root_from_proof(col("leaf"), col("proof"))
    assert_rows(
        proofs.select(
            "doc_id", "subroot", "root", computed_root, "proof.before", "proof.after"
        ),
        [
            (
                row[0],
                subroot,
                root,
                root,
                [step[0] for step in proof],
                [step[1] for step in proof],
            )
            for row, subroot, root, proof in reference_merkle_proofs(rows, shape.fanout)
        ],
    )


def test_edge_case_rows(spark, as_if_large):
    def modify_row(row):
        return (*row[:4], "changed") if row[0] in (3, 50) else row

    rows = [(n, None, "en", None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20 + n, "", lang, -1, "")
        for n, lang in enumerate([None, "", "Z", "😀", "\uffff"])
    ]
    rows += [
        (None, "a", None, 0, "x"),
        (None, "a", None, 0, "y"),
        (4, "a", "en", 0, "same id"),
    ]
    rows += [
        *[(2**63 - 1, "a", "en", 1, "copy")] * 20,
        (50, "a", "de", 1, "long " * 400_000),
    ]
    docs, modified_docs = (
        with_conflicting_columns(
            spark.createDataFrame(data, DOCUMENTS_SCHEMA),
            "leaf",
            "tree",
            "root",
            "identity",
        )
        for data in (rows, list(map(modify_row, rows)))
    )
    assert_rows(
        integrity_report(docs, modified_docs), reference_report(rows, modify_row)
    )


def test_saved_manifest_detects_changed_missing_and_added_documents(spark, tmp_path):
    rows = sorted(make_documents({"en": 30, "fr": 10}))
    build_manifest(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), shape=TreeShape(4, 1)
    ).save(f"{tmp_path}/m")
    manifest = Manifest.load(spark, f"{tmp_path}/m")
    assert manifest.root() == next(reference_merkle_proofs(rows, 4))[2]

    unlisted_rows = [
        (rows[0][0], "web", "moved", *rows[0][3:]),
        (1000, "web", "en", 3, "new"),
    ]
    modified_docs = spark.createDataFrame(unlisted_rows + rows[2:], DOCUMENTS_SCHEMA)
    failed_df = manifest.verify(modified_docs).filter("NOT verified")
    expected = [(rows[0][0], False), (rows[1][0], True)]
    assert_rows(failed_df.select("doc_id", isnull("folded_root")), expected)
    assert_rows(manifest.unlisted(modified_docs), unlisted_rows)


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    rows = make_documents({"en": 1})
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    leaf = leaf_of(rows[0])
    assert_rows(
        integrity_report(docs, docs), [(0, leaf, leaf, leaf, digest(), leaf, True)]
    )
    empty_manifest = build_manifest(docs.limit(0))
    assert empty_manifest.root() is None and empty_manifest.verify(docs).isEmpty()
