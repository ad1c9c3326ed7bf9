"""Persist cleaning rules alongside their output so that later jobs apply the same rules."""

from __future__ import annotations

import json
from dataclasses import asdict, replace

from pyspark.sql import SparkSession

from orderloom.operators.cleaning import CleaningRules
from orderloom.plans.sales import SALES_RULES
from orderloom.sources.files import Location, join_uri

_RULES_FILE = "_rules.json"


def save_rules(spark: SparkSession, uri: str, rules: CleaningRules) -> None:
    """Save the rules under `uri`; `strict` does not affect stored rows, so it is set per run."""
    rules_json = json.dumps(asdict(replace(rules, strict=False)), indent=2)
    Location(spark, join_uri(uri, _RULES_FILE)).write_text(rules_json)


def resolve_rules(
    spark: SparkSession, uri: str, requested_rules: CleaningRules | None = None
) -> CleaningRules:
    """Return the rules for appending to `uri`: the requested or stored rules, else `SALES_RULES`.

    Requested rules take precedence, but raise `ValueError` if they conflict with the stored ones.
    """
    if not (rules_json := Location(spark, join_uri(uri, _RULES_FILE)).read_text()):
        return requested_rules or SALES_RULES
    fields = json.loads(rules_json).items()
    stored_rules = CleaningRules(
        **{k: tuple(v) if isinstance(v, list) else v for k, v in fields}
    )
    if requested_rules and _normalize_rules(requested_rules) != _normalize_rules(
        stored_rules
    ):
        raise ValueError(f"{uri} was built with other cleaning rules: {stored_rules}")
    return requested_rules or stored_rules


def resolve_and_save_rules(
    spark: SparkSession, uri: str, requested_rules: CleaningRules | None
) -> CleaningRules:
    """Return the rules from `resolve_rules`, saving them under `uri` if none are stored yet."""
    rules = resolve_rules(spark, uri, requested_rules)
    if not Location(spark, join_uri(uri, _RULES_FILE)).exists():
        save_rules(spark, uri, rules)
    return rules


def _normalize_rules(rules: CleaningRules) -> CleaningRules:
    return replace(
        rules, allowed_statuses=tuple(sorted(set(rules.allowed_statuses))), strict=False
    )
