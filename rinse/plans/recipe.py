"""Recipes: ordered cleaning rules applied to a table, each on the previous result.

A recipe arrives as JSON text or as parsed Python objects in any of the five
shapes described in :mod:`rinse.functions.recipes`. :func:`parse_recipe`
turns it into canonical rules and checks everything that can be checked
without data (shape, operation names, filter conditions, expressions, types);
:func:`apply_recipe` then folds the rules over a DataFrame. Rules that need a
column check it against the current schema while the plan is built, so an
invalid recipe fails before Spark reads any rows. Statistic rules (z-scores,
encodings, quartiles) run their aggregate when they are applied, because the
columns they add depend on the data.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException, ArithmeticException, ArrayIndexOutOfBoundsException, DateTimeException, NumberFormatException
from pyspark.sql import DataFrame

from rinse.functions.recipes import KNOWN_OPERATIONS, KNOWN_TYPED_OPERATIONS
from rinse.operators import features, missing, relational
from rinse.operators.errors import RuleError
from rinse.plans.auto import auto_clean


log = logging.getLogger(__name__)


class RecipeError(ValueError):
    """A recipe that cannot run; ``status`` says why."""

    def __init__(self, status: str, message: str, rule_no: int | None = None):
        super().__init__(message)
        self.status = status
        self.rule_no = rule_no


@dataclass
class Rule:
    operation: str
    params: dict = field(default_factory=dict)

    def get(self, key, default=None):
        return self.params.get(key, default)


def _load(recipe):
    if recipe is None:
        raise RecipeError("null_body", "recipe is empty")
    if isinstance(recipe, (bytes, bytearray)):
        recipe = recipe.decode("utf-8")
    if isinstance(recipe, str):
        try:
            return json.loads(recipe)
        except ValueError as exc:
            raise RecipeError("not_json", f"recipe is not JSON: {exc}") from None
    return recipe


def recipe_shape(obj) -> str | None:
    if isinstance(obj, dict):
        return "wrapped" if "transformations" in obj else "map"
    if isinstance(obj, list):
        first = obj[0] if obj else None
        if isinstance(first, dict) and "type" in first:
            return "typed"
        if isinstance(first, dict) and "columnName" in first:
            return "form"
        return "list"
    return None


def parse_recipe(recipe, *, strict: bool = True) -> tuple[str, list[Rule]]:
    """Canonical rules of a recipe in any shape, checked without data.

    Raises :class:`RecipeError` for a missing body, invalid JSON, an unknown
    shape, an unknown operation or a rule that cannot be built. With
    ``strict=False`` unknown operations are skipped instead.
    """
    obj = _load(recipe)
    shape = recipe_shape(obj)
    if shape is None:
        raise RecipeError("unknown_shape", "a recipe is a JSON list or object")
    if shape == "map":
        items = [{"operation": op, "column": col} for col, op in obj.items()]
    elif shape == "wrapped":
        items = obj["transformations"]
        if not isinstance(items, list):
            raise RecipeError("unknown_shape", "transformations must be a list")
    else:
        items = obj
    rules = []
    for i, item in enumerate(items):
        if not isinstance(item, dict):
            raise RecipeError("unknown_shape", f"rule {i} is not an object", i)
        rule = _canonical(shape, item, i, strict)
        if rule is not None:
            _check(rule, i)
            rules.append(rule)
    return shape, rules


def _canonical(shape: str, item: dict, i: int, strict: bool) -> Rule | None:
    if shape == "typed" and "operation" not in item:
        op = item.get("type")
        if not isinstance(op, str) or op not in KNOWN_TYPED_OPERATIONS:
            if strict:
                raise RecipeError("unknown_operation", f"rule {i}: unknown type {op!r}", i)
            log.warning("skipping rule %d: unknown type %r", i, op)
            return None
        if op == "filter":
            return Rule("filter", {"condition": item.get("condition")})
        return Rule("rename", {"old_name": item.get("old_column"), "new_name": item.get("new_column")})
    op = item.get("operation", item.get("type") if "operation" not in item else None)
    if not isinstance(op, str) or op not in KNOWN_OPERATIONS:
        if strict:
            raise RecipeError("unknown_operation", f"rule {i}: unknown operation {op!r}", i)
        log.warning("skipping rule %d: unknown operation %r", i, op)
        return None
    params = dict(item)
    params.pop("operation", None)
    if "columnName" in params and "column" not in params:
        params["column"] = params.pop("columnName")
    if op == "rename":
        params.setdefault("old_name", params.get("old_column", params.get("column")))
        params.setdefault("new_name", params.get("new_column"))
    return Rule(op, params)


#: Operations that work on one column, and those that work on one or several.
ONE_COLUMN = ("mean_normalization", "fillna", "cast", "categorical_encoding", "dropna", "normalize", "withColumn")
SOME_COLUMNS = ("drop", "select", "groupBy", "orderBy")

#: What Spark raises when a rule's expression meets a value that it can't take.
VALUE_FAULTS = (ArithmeticException, ArrayIndexOutOfBoundsException, DateTimeException, NumberFormatException)


def _is_name(value) -> bool:
    return isinstance(value, str) and value != ""


def _check(rule: Rule, i: int) -> None:
    """Checks that need no data: fields are there, conditions and expressions parse, types exist."""
    from rinse.functions.columns import parse_type

    op, named = rule.operation, rule.get("columns", rule.get("column"))
    try:
        if op in ONE_COLUMN and not _is_name(rule.get("column")):
            raise RuleError("a column is missing")
        if op in SOME_COLUMNS and not _is_name(named) and not (isinstance(named, list) and named and all(map(_is_name, named))):
            raise RuleError("a column, or a list of columns, is missing")
        if op == "filter":
            cond = rule.get("condition")
            if isinstance(cond, str) and cond in relational.FILTER_CONDITIONS:
                if rule.get("value") is None:
                    raise RuleError(f"filter {cond!r} needs a value")
                if not _is_name(rule.get("column")):
                    raise RuleError("filter needs a column")
            else:
                relational.predicate(cond)
        elif op == "fillna" and rule.get("value") is None:
            raise RuleError("fillna needs a value")
        elif op == "withColumn":
            relational.predicate(rule.get("expression"))
        elif op == "rename":
            for name in ("old_name", "new_name"):
                if not _is_name(rule.get(name)):
                    raise RuleError(f"rename needs {name}")
        elif op == "cast":
            parse_type(rule.get("type"))
        elif op == "normalize":
            float(rule.get("std_dev"))
        elif op in ("groupBy", "agg"):
            wanted = rule.get("aggregates") or []
            if not isinstance(wanted, (dict, list)):
                raise RuleError("aggregates must be a list or an object")
            for spec in wanted.values() if isinstance(wanted, dict) else wanted:
                relational.predicate(spec)
    except (RuleError, ValueError, TypeError) as exc:
        raise RecipeError("invalid_rule", f"rule {i} ({op}): {exc}", i) from None


def _columns(rule: Rule, df: DataFrame, default_all_ints: bool) -> list[str]:
    c = rule.get("columns", rule.get("column"))
    if c is None or c == "auto" or c == ["auto"]:
        return features.integer_columns(df) if default_all_ints else []
    return [c] if isinstance(c, str) else list(c)


def apply_rule(df: DataFrame, rule: Rule) -> DataFrame:
    """Apply one canonical rule."""
    op, get = rule.operation, rule.get
    if op == "auto":
        return auto_clean(df, outliers=get("outliers", True) is not False)
    if op == "mean_normalization":
        return features.mean_normalization(df, get("column"))
    if op == "filter":
        cond = get("condition")
        if cond in relational.FILTER_CONDITIONS:
            return relational.FILTER_CONDITIONS[cond](df, get("column"), get("value"))
        return relational.filter_expression(df, cond)
    if op == "rename":
        return relational.rename_column(df, get("old_name"), get("new_name"))
    if op == "drop":
        cols = get("columns", get("column"))
        for c in [cols] if isinstance(cols, str) else list(cols or []):
            df = relational.drop_column(df, c)
        return df
    if op == "select":
        return relational.select_columns(df, get("columns", get("column")))
    if op == "fillna":
        return missing.fill_missing(df, get("column"), get("value"))
    if op == "cast":
        return relational.cast_column(df, get("column"), get("type"))
    if op == "categorical_encoding":
        return features.categorical_encoding(df, get("column"))
    if op == "detect_outliers":
        return features.detect_outliers(df, _columns(rule, df, True))
    if op == "log_transformation":
        return features.log_transformation(df, _columns(rule, df, True))
    if op == "dropna":
        return missing.dropna_column(df, get("column"))
    if op == "normalize":
        return features.normalize_fixed(df, get("column"), get("std_dev"))
    if op == "withColumn":
        return relational.with_column(df, get("column"), get("expression"))
    if op == "groupBy":
        return relational.group_by(df, get("columns", get("column")), get("aggregates"))
    if op == "agg":
        return relational.aggregate(df, get("aggregates") or ["count(*)"])
    if op == "orderBy":
        return relational.order_by(df, get("columns", get("column")), get("direction", "ascending"))
    raise RuleError(f"unknown operation {op!r}")


def apply_recipe(df: DataFrame, recipe, *, strict: bool = True) -> DataFrame:
    """Apply a recipe (JSON text or parsed) rule by rule; raises :class:`RecipeError` if it cannot run."""
    _, rules = parse_recipe(recipe, strict=strict)
    return apply_rules(df, rules)


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    for i, rule in enumerate(rules):
        try:
            df = apply_rule(df, rule)
        except (RuleError, AnalysisException, *VALUE_FAULTS) as exc:
            raise RecipeError("invalid_rule", f"rule {i} ({rule.operation}): {exc}", i) from None
    return df


# The sample recipe the service ships for the people table: eight rules over name and age.
PEOPLE_SAMPLE_RECIPE = {
    "transformations": [
        {"operation": "filter", "column": "age", "condition": "greater_than", "value": "30"},
        {"operation": "rename", "old_name": "age", "new_name": "Age"},
        {"operation": "drop", "column": "name"},
        {"operation": "select", "columns": ["Age"]},
        {"operation": "fillna", "column": "Age", "value": "0"},
        {"operation": "cast", "column": "Age", "type": "IntegerType"},
        {"operation": "normalize", "column": "Age", "std_dev": 10},
        {"operation": "dropna", "column": "Age"},
    ]
}

# Typed rules of the reads job: keep reads above 16, then rename reads.
TYPED_READS_RULES = [
    {"type": "filter", "condition": "reads > 16"},
    {"type": "rename", "old_column": "reads", "new_column": "read_count"},
]

# Preparation of the reads table, one recipe in each shape: drop failed and empty reads, fill
# gaps, scale the signal, encode the probe kind, count outliers and take logarithms.
READS_PREPARATION = [
    [
        {"operation": "filter", "column": "reads", "condition": "greater_than", "value": "0"},
        {"operation": "fillna", "column": "experiment_type", "value": "unknown"},
    ],
    {"transformations": [{"operation": "mean_normalization", "column": "signal_to_noise"}, {"operation": "categorical_encoding", "column": "experiment_type"}]},
    [{"type": "filter", "condition": "length(sequence) > 0"}, {"type": "rename", "old_column": "SN_filter", "new_column": "passed"}],
    [{"columnName": "reads", "operation": "log_transformation", "condition": ""}],
    {"reads": "detect_outliers"},
]
