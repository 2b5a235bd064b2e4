"""Named quality rules ("expectations"): counting, splitting and reasons.

A rule is a boolean column; a row passes only when the rule is true, so a
NULL result counts as a failure.  Counting is a single aggregation with one
``count_if`` per rule (partial aggregation on every partition, no shuffle of
rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def passes(rule: Column) -> Column:
    """True only when ``rule`` is true (NULL is a failure)."""
    return F.coalesce(rule, F.lit(False))


def all_pass(rules: list[Rule]) -> Column:
    cond = F.lit(True)
    for _, rule in rules:
        cond = cond & passes(rule)
    return cond


def rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: ``expectation``, ``passed_rows``, ``failed_rows``."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(passes(r)).alias(f"_p{i}") for i, (_, r) in enumerate(rules)]
    totals = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("expectation"), F.col(f"_p{i}").alias("passed_rows"),
                 (F.col("_rows") - F.col(f"_p{i}")).alias("failed_rows"))
        for i, (name, _) in enumerate(rules)
    ])
    return (totals.select(F.inline(rows))
                  .select("expectation", F.col("passed_rows").cast("bigint"), F.col("failed_rows").cast("bigint")))


def observe_rules(df: DataFrame, name: str, rules: list[Rule]) -> tuple[DataFrame, Observation]:
    """Attach pass/fail counters to ``df``; they fill in when an action runs.

    Use this where the rows are written anyway, so counting costs no extra
    pass over the data.
    """
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(~passes(r)).alias(f"{rule}_failed") for rule, r in rules]
    return df.observe(obs, *metrics), obs


def reasons_all(checks: list[tuple[Column, str]]) -> Column:
    """Every failing check's label, joined with ', ' in the given order."""
    return F.concat_ws(", ", *[F.when(passes(cond), F.lit(label)) for cond, label in checks])


def reason_first(checks: list[tuple[Column, str]]) -> Column:
    """The first failing check's label, or NULL."""
    expr = None
    for cond, label in checks:
        c = passes(cond)
        expr = F.when(c, F.lit(label)) if expr is None else expr.when(c, F.lit(label))
    return expr
