"""The leaves of a fitted decision tree as rules that can be read and applied elsewhere."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel


@dataclass(frozen=True)
class Rule:
    """What a row must meet to reach one leaf.

    ``above`` < value <= ``up_to`` for every number in ``bounds``;
    ``categories`` holds the admitted indices of each nominal feature that the
    leaf restricts.
    """

    leaf: int
    prediction: int
    bounds: dict[str, tuple[float, float]]
    categories: dict[str, frozenset[int]]


def leaf_rules(model: DecisionTreeClassificationModel, names: Sequence[str]) -> list[Rule]:
    """One rule per leaf, numbered as the model's ``leafCol`` numbers them (from the left). ``names`` are its features in order."""
    rules = []
    open_nodes = [(model._call_java("rootNode"), {}, {})]
    while open_nodes:
        node, bounds, categories = open_nodes.pop()
        if node.getClass().getSimpleName() == "LeafNode":
            rules.append(Rule(len(rules), int(node.prediction()), bounds, categories))
            continue
        split = node.split()
        name = names[split.featureIndex()]
        if split.getClass().getSimpleName() == "ContinuousSplit":
            above, up_to = bounds.get(name, (-math.inf, math.inf))
            left = {**bounds, name: (above, min(up_to, split.threshold()))}, categories
            right = {**bounds, name: (max(above, split.threshold()), up_to)}, categories
        else:
            admitted = lambda side: frozenset(map(int, side)) & categories.get(name, frozenset(map(int, side)))
            left = bounds, {**categories, name: admitted(split.leftCategories())}
            right = bounds, {**categories, name: admitted(split.rightCategories())}
        open_nodes += [(node.rightChild(), *right), (node.leftChild(), *left)]  # the left one is taken next
    return rules
