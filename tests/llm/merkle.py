"""In-memory, pure-Python reference implementation of the Merkle manifest."""

from hashlib import sha256


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    values = (row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's proof path: its left and right siblings at every level."""
    indices, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, index in zip(paths, indices):
            start = index - index % fan_out
            path.append(
                (
                    "".join(nodes[start:index]),
                    "".join(nodes[index + 1 : start + fan_out]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        indices = [index // fan_out for index in indices]
    return nodes[0], paths


def expected_manifest_digests(docs: list[dict], fan_out: int = 16) -> list[dict]:
    """Return the expected `manifest_digests` output. A document's `presented` text may differ from its original."""
    sources = sorted(
        {row.get("source") for row in docs},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_docs = sorted(
        docs, key=lambda row: (row["doc_id"] is not None, row["doc_id"], leaf(row))
    )
    source_groups = [
        [row for row in sorted_docs if row.get("source") == source]
        for source in sources
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf, rows)), fan_out) for rows in source_groups
    ]
    root, subroot_paths = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    results = []
    for rows, (subroot, paths), subroot_path in zip(
        source_groups, subtrees, subroot_paths
    ):
        for row, path in zip(rows, paths):
            node = leaf(row | {"text": row.get("presented", row.get("text"))})
            for left, right in path + subroot_path:
                node = digest(left, node, right)
            proof = digest(*(left + right for left, right in path + subroot_path))
            results.append(
                {
                    "doc_id": row["doc_id"],
                    "leaf": leaf(row),
                    "subroot": subroot,
                    "root": root,
                    "proof_sha256": proof,
                    "folded_root": node,
                    "verified": node == root,
                }
            )
    return results
