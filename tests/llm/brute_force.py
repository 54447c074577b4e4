"""Brute-force reference implementations of clustering, edit distance and Merkle trees."""

import hashlib
from itertools import combinations


def cluster_all_pairs(items, is_match):
    """Return the matching index pairs in ``items`` and the lowest index in each item's cluster."""
    pairs = [
        (a, b)
        for a, b in combinations(range(len(items)), 2)
        if is_match(items[a], items[b])
    ]
    return pairs, connected_components(len(items), pairs)


def connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
    return row[-1]


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(fields):
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def build_merkle_tree(nodes, arity):
    """Return the Merkle root and each node's proof: its left and right siblings at each level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group, offset = divmod(leaf_index // span, arity)
            proof.append(
                ("".join(groups[group][:offset]), "".join(groups[group][offset + 1 :]))
            )
        nodes, span = [sha256(*siblings) for siblings in groups], span * arity
    return nodes[0], proofs


def build_expected_manifest(rows, arity=2):
    """Return each (id, source, language, ...) row with its leaf hash, subroot, root and proof."""
    languages = sorted(
        {row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    groups = [
        [row for row in sorted_rows if row[2] == language] for language in languages
    ]
    subtrees = [build_merkle_tree(list(map(leaf_of, group)), arity) for group in groups]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def compute_root_from_proof(digest, proof):
    for left, right in proof:
        digest = sha256(left, digest, right)
    return digest
