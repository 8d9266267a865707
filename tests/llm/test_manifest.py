"""The Merkle manifest, against trees built and folded node by node."""

import hashlib

import pytest

from quarry.llm import manifest

SCHEMA = ("doc_id long, source string, lang string, n_chars long, text string, arrived string, "
          "digest string, path string, tree int")


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(nodes):
    """The root, and each leaf's siblings to the left and right by level."""
    steps, holds = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for i in range(len(run)):
                for leaf in holds[at + i]:
                    steps[leaf].append((run[:i], run[i + 1:]))
            above.append(_hash(*run))
            held.append([leaf for h in holds[at:at + 16] for leaf in h])
        nodes, holds = above, held
    return nodes[0], steps


def _expected(rows):
    """``rows`` hold a document's five fields and the text received."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = [(r[0], _leaf(r[:5]), _leaf((*r[:4], r[5]))) for r in rows if r[1] == source]
        own.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees.append((own, *_tree([leaf for _, leaf, _ in own])))
    root, upper = _tree([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, steps), rest in zip(trees, upper):
        for (doc, leaf, arrived), below in zip(own, steps):
            path, folded = below + rest, arrived
            for left, right in path:
                folded = _hash(*left, folded, *right)
            proof = _hash(*[s for left, right in path for s in (*left, *right)])
            out.append((doc, leaf, subroot, root, proof, folded, folded == root))
    return sorted(out, key=repr)


def _rows():
    texts = [None, "", "é\n\U0001f600", "Some Text", "x" * 5000]
    row = lambda i, s: (i, s, [None, "en"][i % 2], [None, i][i % 3 > 0], texts[i % 5],
                        "changed" if i % 4 == 0 else texts[i % 5])
    large = [row(i, "large") for i in range(0, 900, 3)]  # three levels
    some = [row(i, s) for i, s in enumerate([None, "", "é", "z", "large ", None] * 4)]
    many = [row(i, f"s{i}") for i in range(2000, 2020)]  # more sources than one node takes
    odd = [large[7], large[7], (None, "z", None, None, None, None), (None, None, "x", 1, "t", "t")]
    return large + some + many + odd


@pytest.mark.parametrize("rows", [_rows(), _rows()[:17], _rows()[:1]], ids=["all", "17", "one"])
def test_proofs_match_trees_built_by_hand(spark, rows):
    documents = spark.createDataFrame([(*r, "own", "own", 1) for r in rows], SCHEMA).repartition(5)
    got = manifest.prove_documents(documents, "arrived")
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _expected(rows)


def test_unchanged_documents_are_verified_and_no_documents_give_none(spark):
    documents = spark.createDataFrame([(*r, "own", "own", 1) for r in _rows()[:40]], SCHEMA)
    assert manifest.prove_documents(documents).where("verified").count() == 40
    assert manifest.prove_documents(documents.limit(0)).count() == 0
