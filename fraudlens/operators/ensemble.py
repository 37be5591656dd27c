"""Voting ensembles: independently fitted members, hard majority vote.

``VotingEnsemble`` is a ``pyspark.ml`` Estimator. Its members are given as
ensemble slots (slot number, model settings, bagging on or off). All bagged or
class-weighted trees grow together, and all unbagged logistic members are
fitted in shared passes; other members have their own fits, a few at a time
from a thread pool (as ``CrossValidator`` does with ``parallelism``). Identical
unbagged members are fitted once. With bagging, each slot trains on its own
seeded row bag and feature subset (Random Patches).

``VotingEnsembleModel`` scores by chaining the members' transforms, each
emitting only its prediction column, and votes with an array expression:
scoring is a per-row projection with no shuffle. The trees grown together
vote in one Arrow function.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.vote import majority_vote
from fraudlens.operators.bagged_trees import BaggedTrees, Tree, TreeSettings, fit_bagged_trees
from fraudlens.operators import models as M
from fraudlens.operators.forest import ForestModel
from fraudlens.operators.logistic import PenalisedLogisticModel
from fraudlens.operators.sampling import (
    bag_columns, bag_fraction, bag_member_expr, original_bag_columns, original_bag_draw, original_bag_member_expr,
)
from fraudlens.storage import placed

INDEPENDENT = "independent"   # per-slot bags, distinct seeded feature subsets
ORIGINAL = "original"         # nested bags, with-replacement column draws


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@dataclass(frozen=True)
class ModelSpec:
    """One named model setting."""

    model_name: str
    family: str
    penalty: str | None = None
    c: float | None = None
    l1_ratio: float | None = None
    impurity: str | None = None
    max_depth: int | None = None
    min_samples_split: int | None = None
    num_trees: int | None = None
    max_bins: int | None = None
    class_weighted: bool = False

    @classmethod
    def from_row(cls, row) -> ModelSpec:
        d = row.asDict()
        ints = ("max_depth", "min_samples_split", "num_trees", "max_bins")
        return cls(
            model_name=d["model_name"], family=d["family"], penalty=d.get("penalty"),
            c=_num(d.get("c")), l1_ratio=_num(d.get("l1_ratio")), impurity=d.get("impurity"),
            class_weighted=bool(d.get("class_weighted")),
            **{k: (int(_num(d.get(k))) if _num(d.get(k)) is not None else None) for k in ints},
        )


@dataclass(frozen=True)
class Slot:
    """A position in an ensemble; earlier slots win vote ties."""

    slot: int
    model_name: str
    bagging: bool


def load_model_specs(specs: DataFrame) -> dict[str, ModelSpec]:
    """Model settings by name (a small configuration table)."""
    return {r["model_name"]: ModelSpec.from_row(r) for r in specs.collect()}


def load_slots(slots: DataFrame, ensemble: str) -> list[Slot]:
    """The ensemble's slots in order (repeated configuration rows count once)."""
    rows = (slots.where(F.col("ensemble") == ensemble)
            .select("slot", "model_name", "bagging").distinct().orderBy("slot").collect())
    out = [Slot(int(r["slot"]), r["model_name"], bool(r["bagging"])) for r in rows]
    if len({s.slot for s in out}) != len(out):
        raise ValueError(f"ensemble {ensemble!r} has conflicting rows for one slot")
    return out


def fit_spec(spec: ModelSpec, train: DataFrame, features_col: str = "features",
             label_col: str = "label", weight_col: str | None = "weight",
             feature_columns: Sequence[str] | None = None, seed: int = M.DEFAULT_SEED):
    """Fit the model a spec describes on ``train``.

    Trees and forests read the assembled ``features_col`` vector; logistic
    models read the plain ``feature_columns``.
    """
    w = weight_col if spec.class_weighted else None
    common = dict(features_col=features_col, label_col=label_col)
    if spec.family == "logistic":
        if not feature_columns:
            raise ValueError("logistic members need their plain feature columns")
        return M.logistic(train, list(feature_columns), penalty=spec.penalty, c=spec.c, l1_ratio=spec.l1_ratio,
                          label_col=label_col, weight_col=w)
    if spec.family == "tree":
        return M.decision_tree(train, impurity=spec.impurity or "gini", max_depth=spec.max_depth,
                               max_bins=spec.max_bins, min_samples_split=spec.min_samples_split,
                               weight_col=w, seed=seed, **common)
    if spec.family == "forest":
        return M.random_forest(train, num_trees=spec.num_trees or 20, impurity=spec.impurity or "gini",
                               max_depth=spec.max_depth, max_bins=spec.max_bins,
                               min_samples_split=spec.min_samples_split, weight_col=w, seed=seed, **common)
    raise ValueError(f"unknown model family {spec.family!r}")


def fit_logistic_specs(specs: Sequence[ModelSpec], train: DataFrame, feature_columns: Sequence[str],
                       label_col: str = "label", weight_col: str = "weight") -> dict[str, PenalisedLogisticModel]:
    """The logistic models among ``specs`` by name, fitted together on the same rows."""
    models = {}
    for weighted in (True, False):
        chosen = [s for s in specs if s.family == "logistic" and s.class_weighted == weighted]
        if chosen:
            fitted = M.logistics(train, feature_columns, [(s.penalty, s.c, s.l1_ratio) for s in chosen],
                                 label_col=label_col, weight_col=weight_col if weighted else None)
            models |= {s.model_name: model for s, model in zip(chosen, fitted)}
    return models


def fit_weighted_trees(specs: Sequence[ModelSpec], train: DataFrame, weight_col: str = "weight") -> dict[str, ForestModel]:
    """The class-weighted single trees among ``specs`` by name, grown together on the same rows."""
    chosen = [s for s in specs if s.family == "tree" and s.class_weighted]
    trees = [M.TreeOptions(s.impurity or "gini", s.max_depth, s.min_samples_split, weight_col) for s in chosen]
    grown = M.decision_trees(train, trees, max_bins=max(s.max_bins or 32 for s in chosen)) if chosen else []
    return {s.model_name: model for s, model in zip(chosen, grown)}


@dataclass
class Member:
    """A fitted ensemble slot."""

    slot: int
    spec: ModelSpec
    features: list[str]
    fraction: float | None
    train_rows: int
    fit_id: int
    model: object = None
    constant: int | None = None


@dataclass
class _Plan:
    slot: Slot
    features: list[str]
    fraction: float | None
    fit_id: int
    members: list[int] = field(default_factory=list)


class VotingEnsemble(Estimator):
    """Hard-vote ensemble of independently fitted MLlib models.

    ``slots`` lists the members in vote order; ``specs`` maps each model name
    to its settings. ``feature_names`` names the entries of the assembled
    ``features_col`` vector. Rows carry a ``weight_col`` (class weights, used
    by class-weighted members) and a ``key`` (drives the seeded bags).
    """

    def __init__(self, slots: Sequence[Slot], specs: dict[str, ModelSpec], feature_names: Sequence[str],
                 feature_columns: Sequence[str] | None = None,
                 features_col: str = "features", label_col: str = "label", weight_col: str = "weight",
                 key: str = "txn_id", seed: int = 42, parallelism: int = 8, sampling: str = INDEPENDENT):
        super().__init__()
        self.slots = list(slots)
        self.specs = dict(specs)
        self.feature_names = list(feature_names)
        self.feature_columns = list(feature_columns or feature_names)
        self.features_col = features_col
        self.label_col = label_col
        self.weight_col = weight_col
        self.key = key
        self.seed = seed
        self.parallelism = max(1, int(parallelism))
        self.sampling = sampling

    def _plan(self) -> list[_Plan]:
        plans, shared = [], {}
        for slot in self.slots:
            if slot.model_name not in self.specs:
                raise ValueError(f"slot {slot.slot}: unknown model {slot.model_name!r}")
            if not slot.bagging:
                if slot.model_name not in shared:
                    shared[slot.model_name] = _Plan(slot, list(self.feature_names), None, len(plans))
                    plans.append(shared[slot.model_name])
                shared[slot.model_name].members.append(slot.slot)
                continue
            fraction = bag_fraction(slot.slot, self.seed)
            if self.sampling == ORIGINAL:
                drawn = original_bag_columns(self.feature_names, self.label_col, slot.slot, self.seed)
                feats = [f for f in self.feature_names if f in set(drawn)]
            else:
                feats = bag_columns(self.feature_names, slot.slot, self.seed)
            plan = _Plan(slot, feats, fraction, len(plans), [slot.slot])
            plans.append(plan)
        return plans

    def _in_bag(self, plan: _Plan, in_batches: bool = False) -> Column:
        if plan.fraction is None:
            return F.lit(True)
        if self.sampling == ORIGINAL:
            return original_bag_member_expr(plan.fraction, self.key, self.seed)
        return bag_member_expr(plan.slot.slot, plan.fraction, self.key, self.seed, in_batches)

    def _fit_one(self, train: DataFrame, plan: _Plan, n_rows: int) -> Member:
        spec = self.specs[plan.slot.model_name]
        rows = train.where(self._in_bag(plan))
        member = Member(plan.slot.slot, spec, plan.features, plan.fraction, n_rows, plan.fit_id)
        if not plan.features:
            by_class = {r[0]: r[1] for r in rows.groupBy(self.label_col).agg(F.sum(self.weight_col)).collect()}
            member.constant = int(max(by_class, key=lambda c: (by_class[c], -c))) if by_class else 0
            return member
        fcol = self.features_col
        if plan.features != self.feature_names and spec.family != "logistic":
            fcol = f"__features_{plan.fit_id}"
            rows = _slice(rows, self.features_col, fcol, self.feature_names, plan.features)
        columns = [self.feature_columns[self.feature_names.index(f)] for f in plan.features]
        member.model = fit_spec(spec, rows, features_col=fcol, label_col=self.label_col,
                                weight_col=self.weight_col, feature_columns=columns,
                                seed=self.seed + plan.fit_id)
        return member

    def _grown_together(self, plan: _Plan) -> bool:
        spec = self.specs[plan.slot.model_name]
        return bool(plan.features) and spec.family == "tree" and (plan.fraction is not None or spec.class_weighted)

    def _fit_bagged_trees(self, dataset: DataFrame, plans: list[_Plan], total: int,
                          class_weights: tuple[float, float]) -> BaggedTrees:
        settings, nested = [], self.sampling == ORIGINAL
        if nested:  # one draw per row for all bags
            dataset = dataset.withColumn("__bag_draw", original_bag_draw(self.key, self.seed))
        for p in plans:
            spec = self.specs[p.slot.model_name]
            bag = F.col("__bag_draw") < p.fraction if nested and p.fraction is not None else self._in_bag(p, in_batches=True)
            settings.append(TreeSettings(
                bag, tuple(self.feature_names.index(f) for f in p.features), spec.impurity or "gini",
                M.tree_depth(spec.max_depth), spec.min_samples_split or 2, class_weights if spec.class_weighted else (1.0, 1.0)))
        return fit_bagged_trees(dataset, self.feature_columns, settings, total, self.key, self.label_col,
                                max([self.specs[p.slot.model_name].max_bins or 32 for p in plans]))

    def _fit(self, dataset: DataFrame) -> VotingEnsembleModel:
        plans = self._plan()
        weight_of = [F.coalesce(F.max(F.when(F.col(self.label_col) == c, F.col(self.weight_col))), F.lit(1.0)) for c in (0, 1)]
        bagged = [p for p in plans if self._grown_together(p)]
        together = [p for p in plans if p.fraction is None and self.specs[p.slot.model_name].family == "logistic"]
        counted = [p for p in plans if p not in bagged]
        total, *found = dataset.agg(F.count(F.lit(1)), *weight_of, *[F.count_if(self._in_bag(p)) for p in counted]).first()
        rows = dict(zip([p.fit_id for p in counted], found[2:]))
        models, cuts = {}, None
        if bagged:
            trees = self._fit_bagged_trees(dataset, bagged, total, tuple(map(float, found[:2])))
            models, cuts = {p.fit_id: tree for p, tree in zip(bagged, trees.trees)}, trees.cuts
            rows |= {p.fit_id: n for p, n in zip(bagged, trees.sizes)}
        # the other members' sums and samples follow the layout of the rows
        laid = placed(dataset, self.key) if counted else dataset
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            logistic = pool.submit(fit_logistic_specs, [self.specs[p.slot.model_name] for p in together], laid,
                                   self.feature_columns, self.label_col, self.weight_col)
            alone = {p.fit_id: pool.submit(self._fit_one, laid, p, rows[p.fit_id])
                     for p in counted if p not in together}
            models |= {p.fit_id: logistic.result()[p.slot.model_name] for p in together}
            fitted = [alone[p.fit_id].result() if p.fit_id in alone else
                      Member(p.slot.slot, self.specs[p.slot.model_name], p.features, p.fraction, rows[p.fit_id], p.fit_id,
                             models[p.fit_id])
                      for p in plans]
        members = []
        for plan, m in zip(plans, fitted):
            for s in plan.members:
                members.append(Member(s, m.spec, m.features, m.fraction, m.train_rows, m.fit_id,
                                      m.model, m.constant))
        members.sort(key=lambda m: m.slot)
        return VotingEnsembleModel(members, self.feature_names, self.features_col, self.feature_columns, cuts)


def _slice(df: DataFrame, features_col: str, out: str, names: Sequence[str], subset: Sequence[str]) -> DataFrame:
    idx = [list(names).index(f) for f in subset]
    return VectorSlicer(inputCol=features_col, outputCol=out, indices=idx).transform(df)


class VotingEnsembleModel(Model):
    """Fitted members in slot order; adds ``votes`` and ``prediction``."""

    def __init__(self, members: list[Member], feature_names: Sequence[str], features_col: str = "features",
                 feature_columns: Sequence[str] | None = None, cuts=None):
        super().__init__()
        self.feature_columns = list(feature_columns or feature_names)
        self.cuts = cuts
        self.members = members
        self.feature_names = list(feature_names)
        self.features_col = features_col

    def with_votes(self, df: DataFrame, votes_col: str = "votes") -> DataFrame:
        """Add ``votes``: array of member predictions, element i from slot i."""
        out, temp, vote_of = df, [], {}
        bagged = {m.fit_id: m.model for m in self.members if isinstance(m.model, Tree)}
        if bagged:
            votes = BaggedTrees(list(bagged.values()), self.cuts, []).votes(self.feature_columns)
            out, temp = out.withColumn("__bagged_votes", votes), ["__bagged_votes"]
            vote_of = {fit_id: F.col("__bagged_votes")[i] for i, fit_id in enumerate(bagged)}
        for m in self.members:
            if m.fit_id in vote_of:
                continue
            vcol = f"__vote_{m.fit_id}"
            if m.model is None:
                out = out.withColumn(vcol, F.lit(m.constant).cast("int"))
            else:
                fcol = self.features_col
                if m.features != self.feature_names and not isinstance(m.model, PenalisedLogisticModel):
                    fcol = f"__features_{m.fit_id}"
                    out = _slice(out, self.features_col, fcol, self.feature_names, m.features)
                    temp.append(fcol)
                scorer = M.quiet(m.model, vcol)
                scorer.setFeaturesCol(fcol)
                out = scorer.transform(out)
            vote_of[m.fit_id] = F.col(vcol)
            temp.append(vcol)
        votes = F.array(*[vote_of[m.fit_id].cast("int") for m in self.members])
        return out.withColumn(votes_col, votes).drop(*temp)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_votes(dataset).withColumn("prediction", majority_vote("votes"))

    def summary(self, spark) -> DataFrame:
        """One row per slot: what each member trained on."""
        rows = [(m.slot, m.spec.model_name, m.spec.family, int(m.train_rows), len(m.features), m.fraction,
                 list(m.features)) for m in self.members]
        return spark.createDataFrame(
            rows, "slot int, model_name string, family string, train_rows bigint, n_features int, "
                  "fraction double, features array<string>")
