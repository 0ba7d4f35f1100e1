"""Reference implementation of the Merkle manifest, built level by level in memory."""

import hashlib
from itertools import groupby


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(*fields):
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_reference_tree(leaves, fanout):
    """Return the root hash and each leaf's proof path, as `(before, after)` sibling hashes per level."""
    nodes, paths, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            node_index = leaf_index // leaves_per_node
            group_start = node_index - node_index % fanout
            path.append(
                (
                    "".join(nodes[group_start:node_index]),
                    "".join(nodes[node_index + 1 : group_start + fanout]),
                )
            )
        nodes, leaves_per_node = [
            digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)
        ], leaves_per_node * fanout
    return nodes[0], paths


def build_reference_manifest(records, fanout=3):
    """Return `(doc_id, source, leaf, subroot, root, proof)` for each `(doc_id, source, ...)` record."""
    sorted_records = sorted(
        records,
        key=lambda r: (
            r[1] is not None,
            (r[1] or "").encode(),
            r[0] is None,
            r[0],
            hash_leaf(*r),
        ),
    )
    source_groups = [
        list(group) for _, group in groupby(sorted_records, lambda record: record[1])
    ]
    subtrees = [
        build_reference_tree([hash_leaf(*record) for record in group], fanout)
        for group in source_groups
    ]
    root, subroot_paths = build_reference_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (*record[:2], hash_leaf(*record), subroot, root, (*path, *subroot_path))
        for group, (subroot, paths), subroot_path in zip(
            source_groups, subtrees, subroot_paths, strict=True
        )
        for record, path in zip(group, paths, strict=True)
    ]
