"""Trees as plain rules: extract leaves from a fitted Spark tree, score rows by rule text.

A rule is a conjunction ``column <= value`` / ``column > value`` joined by
`` and ``, from the root to a leaf. Scoring compiles each rule into a native
predicate, so a rule set runs as one projection without the model.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IF = re.compile(r"^\s*If \(feature (\d+) <= ([-0-9.eE]+)\)")
_ELSE = re.compile(r"^\s*Else \(feature (\d+) > ([-0-9.eE]+)\)")
_LEAF = re.compile(r"^\s*Predict: ([-0-9.eE]+)")
_TERM = re.compile(r"^\s*([A-Za-z_][A-Za-z0-9_]*)\s*(<=|>)\s*([-0-9.eE]+)\s*$")


def leaf_rules(model, features: Sequence[str]) -> list[str]:
    """Root-to-leaf conditions of a fitted decision tree, in the tree's leaf order."""
    text = model.toDebugString.splitlines()
    path: list[str] = []
    depths: list[int] = []
    rules = []
    for line in text:
        indent = len(line) - len(line.lstrip())
        m_if, m_else, m_leaf = _IF.match(line), _ELSE.match(line), _LEAF.match(line)
        if m_if or m_else:
            while depths and depths[-1] >= indent:
                depths.pop()
                path.pop()
            m = m_if or m_else
            op = "<=" if m_if else ">"
            path.append(f"{features[int(m.group(1))]} {op} {float(m.group(2))!r}")
            depths.append(indent)
        elif m_leaf:
            while depths and depths[-1] >= indent:
                depths.pop()
                path.pop()
            rules.append(" and ".join(path) if path else "true")
    return rules


def leaf_paths(model, features: Sequence[str]) -> list[tuple[str, ...]]:
    """Conditions from the root to each leaf, in the tree's leaf order; none for a tree that is one leaf."""
    return [() if rule == "true" else tuple(rule.split(" and ")) for rule in leaf_rules(model, features)]


def scores_at_depth(paths: Sequence[tuple[str, ...]], counts: dict[int, tuple[int, int]], depth: int) -> list[float]:
    """Share of positives that each leaf's rows would get from the same tree grown to ``depth`` only.

    ``counts`` has the positive and negative training rows of each leaf. As in a
    fitted tree, a branch whose leaves all predict the same class is one leaf.
    """
    total: dict[tuple[str, ...], list[int]] = {}
    for leaf, path in enumerate(paths):
        for length in range(min(len(path), depth) + 1):
            node = total.setdefault(path[:length], [0, 0])
            node[0] += counts[leaf][0]
            node[1] += counts[leaf][1]
    classes: dict[tuple[str, ...], set[bool]] = {}
    for path in {path[:depth] for path in paths}:
        for length in range(len(path) + 1):
            classes.setdefault(path[:length], set()).add(total[path][0] > total[path][1])
    ends = [next(path[:n] for n in range(depth + 1) if len(classes[path[:n]]) == 1) for path in paths]
    return [total[end][0] / sum(total[end]) for end in ends]


def rule_predicate(rule: str) -> Column:
    if rule.strip() == "true":
        return F.lit(True)
    cond = F.lit(True)
    for term in rule.split(" and "):
        m = _TERM.match(term)
        if not m:
            raise ValueError(f"not a rule term: {term!r}")
        col, op, val = m.group(1), m.group(2), float(m.group(3))
        x = F.col(col).cast("double")
        cond = cond & (x <= F.lit(val) if op == "<=" else x > F.lit(val))
    return cond


def leaf_of(rules: Sequence[tuple[int, str]]) -> Column:
    """Leaf id of the first rule a row satisfies; null when it satisfies none."""
    expr = None
    for leaf_id, rule in rules:
        p = rule_predicate(rule)
        expr = F.when(p, F.lit(leaf_id)) if expr is None else expr.when(p, F.lit(leaf_id))
    return expr if expr is not None else F.lit(None).cast("int")
