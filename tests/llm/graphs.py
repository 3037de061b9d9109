"""Brute-force connected components for the tests."""


def components(nodes, linked):
    """The smallest node that each node reaches; ``linked`` tells whether two are linked."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if a != b and linked(a, b) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root
