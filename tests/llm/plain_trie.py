"""Brute-force reference implementation of a prefix trie, for small inputs."""

from tests.support import sha

COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def build_trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    conv_ids_by_node = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node.setdefault(tuple(turns[:depth]), []).append(conv_id)
    parents = [node[:-1] for node in conv_ids_by_node if node]
    trie_rows = []
    for node, conv_ids in conv_ids_by_node.items():
        subtree = [other for other in conv_ids_by_node if other[: len(node)] == node]
        saved_tokens = sum(
            (len(conv_ids_by_node[other]) - 1) * len(other[-1][1].encode().split())
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent_conv_id = conv_ids_by_node[node[:-1]][0] if node else None
        n_leaves = len(set(subtree) - set(parents))
        trie_rows.append(
            (
                conv_ids[0],
                len(node),
                parent_conv_id,
                len(conv_ids),
                parents.count(node),
                n_leaves,
                saved_tokens,
                sha(terminal_ids),
            )
        )
    return sorted(trie_rows, key=lambda row: row[:2])
