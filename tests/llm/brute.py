"""Plain Python versions of what the corpus operators compute, for small tables."""

from __future__ import annotations

import hashlib
import re

WHITE = re.compile(r"[\x20\x09-\x0D]")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def components(nodes: list, linked) -> dict:
    """The least node reachable from each node, comparing all pairs."""
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {node: find(node) for node in nodes}


def shingles(text: str | None, width: int) -> set:
    lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return set()
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


SECRETS = {
    "assign": r"""(?a:((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def secrets(text: str | None) -> list[tuple]:
    """(start, order, end, kind), dropping failing matches after matching."""
    found = []
    for order, (kind, pattern) in enumerate(SECRETS.items()):
        for m in re.finditer(pattern, text or ""):
            size = len(m[2]) if kind == "assign" else len(m[0])
            if size >= {"assign": 12, "access": 18, "hex": 16}[kind]:
                found.append((m.start(), order, m.end(), kind))
    return sorted(found)


PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def personal(text: str | None) -> list[tuple]:
    """(order, start, end, kind), dropping failing matches after matching."""
    found = []
    for order, (kind, pattern) in enumerate(PERSONAL.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else 0,
                    "card": 13 <= len(digits) <= 19 and luhn(digits),
                    "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((order, m.start(), m.end(), kind))
    return sorted(found)
