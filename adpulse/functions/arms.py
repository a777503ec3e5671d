"""Experiment arm rule sets.

The request log carries a bucket ('0'-'9') and an experiment label. Different
analyses split the buckets into arms differently, so each split is a named rule
set rather than one hard-coded mapping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.columns import col


@dataclass(frozen=True)
class ArmRule:
    """Buckets that put a user of one type in `arm`; other buckets get `elsewhere`."""

    buckets: tuple[str, ...]
    arm: str
    elsewhere: str


@dataclass(frozen=True)
class ArmRules:
    new: ArmRule
    old: ArmRule
    unplaced: str  # unknown user type or null bucket


# The three splits used by the acceptance and A/B analyses (bucket texts compared exactly).
ARM_RULES: dict[str, ArmRules] = {
    # control-arm size of the targeting 1.0 ratio experiment
    "ratio": ArmRules(
        new=ArmRule(("7", "8", "9"), "test", "control"),
        old=ArmRule(("1", "2", "3"), "test", "control"),
        unplaced="unknown",
    ),
    # control arm of the targeting 1.0 evaluation
    "eval_v1": ArmRules(
        new=ArmRule(("0", "1", "2", "3", "4", "5", "6"), "control", "unknown"),
        old=ArmRule(("0", "4", "5", "6"), "control", "unknown"),
        unplaced="other",
    ),
    # test arm of the targeting 2.0 evaluation
    "eval_v2": ArmRules(
        new=ArmRule(("7", "8", "9"), "test", "unknown"),
        old=ArmRule(("1", "2", "3"), "test", "unknown"),
        unplaced="other",
    ),
}


def arm(user_type: str | Column, bucket: str | Column, rules: str | ArmRules) -> Column:
    """Arm of a request from its user type ('new'/'old'/'unknown') and raw bucket text."""
    r = ARM_RULES[rules] if isinstance(rules, str) else rules
    ut, b = col(user_type), col(bucket)

    def side(rule: ArmRule) -> Column:
        return F.when(b.isin(*rule.buckets), F.lit(rule.arm)).otherwise(F.lit(rule.elsewhere))

    return (
        F.when(b.isNull() | ~ut.isin("new", "old"), F.lit(r.unplaced))
        .when(ut == "new", side(r.new))
        .otherwise(side(r.old))
    )
