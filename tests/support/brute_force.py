"""Brute-force reference implementations of the distributed operators."""


def edit_distance(source, target):
    """Return the Levenshtein distance between two strings."""
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


def find_connected_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for src, dst in edges:
        endpoint_components = (
            component_by_node.setdefault(node, {node}) for node in (src, dst)
        )
        smaller, larger = sorted(endpoint_components, key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    unique_components = {
        id(component): component for component in component_by_node.values()
    }
    return {frozenset(component) for component in unique_components.values()}


def find_chain_end(successors, node):
    """Return the terminal node and hop count, or ``(None, None)`` if the chain reaches a cycle."""
    visited = set()
    while node in successors:
        if node in visited:
            return None, None
        visited.add(node)
        node = successors[node]
    return node, len(visited)
