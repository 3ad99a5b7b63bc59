"""Classification metrics for binary flags against labels. Each report is one aggregation with a fixed-size result."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, try_divide

from ledgersift.functions.features import LABEL, is_anomalous, is_normal
from ledgersift.functions.numeric import as_flag, safe_divide
from ledgersift.functions.tabular import inline_rows

# Maps each confusion matrix cell to its (actual, predicted) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def precision_recall_f1(
    tp: str = "tp", fp: str = "fp", fn: str = "fn"
) -> dict[str, Column]:
    """Build precision, recall and F1 expressions from confusion count columns, treating 0/0 as 0."""
    true_positives = col(tp)
    false_positives = col(fp)
    false_negatives = col(fn)
    return {
        "precision": safe_divide(true_positives, true_positives + false_positives),
        "recall": safe_divide(true_positives, true_positives + false_negatives),
        "f1": safe_divide(
            2 * true_positives, 2 * true_positives + false_positives + false_negatives
        ),
    }


def confusion_counts(
    df: DataFrame,
    flags: Mapping[str, str],
    label: str = LABEL,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``(keys..., detector, tp, fp, fn, tn)`` for each flag column. Only rows labelled 0 or 1 are counted."""
    row_exprs = (
        {"detector": name, **_confusion_aggregates(flag, label)}
        for name, flag in flags.items()
    )
    return df.groupBy(*keys).agg(inline_rows(row_exprs))


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot ``confusion_counts`` to ``(detector, actual, predicted, n_rows)``, including zero counts."""
    row_exprs = (
        {"actual": actual, "predicted": predicted, "n_rows": col(cell)}
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts_df.select("detector", inline_rows(row_exprs))


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Compute ``(detector, entry, precision, recall, f1, support)`` from the output of ``confusion_counts``.

    The entries are the two classes, overall accuracy, and the macro and support-weighted averages.
    """
    normal = precision_recall_f1("tn", "fn", "fp")
    anomaly = precision_recall_f1()
    n_normals = col("tn") + col("fp")
    n_anomalies = col("tp") + col("fn")
    total = n_normals + n_anomalies
    entries = {
        "Normal": (normal, n_normals),
        "Anomaly": (anomaly, n_anomalies),
        "accuracy": (
            {name: safe_divide(col("tp") + col("tn"), total) for name in normal},
            total,
        ),
        "macro avg": (
            {name: (normal[name] + anomaly[name]) / 2 for name in normal},
            total,
        ),
        "weighted avg": (
            {
                name: safe_divide(
                    normal[name] * n_normals + anomaly[name] * n_anomalies, total
                )
                for name in normal
            },
            total,
        ),
    }
    row_exprs = (
        {"entry": entry, **metrics, "support": support}
        for entry, (metrics, support) in entries.items()
    )
    return counts_df.select("detector", inline_rows(row_exprs))


def compare_detector_settings(
    df: DataFrame, flags: Mapping[tuple[str, float], Column], label: str = LABEL
) -> DataFrame:
    """Compute alert volume, precision, recall and F1 for flags keyed by ``(detector, setting)`` in a single scan."""
    flag_cols = {key: f"_flag{index}" for index, key in enumerate(flags)}
    flagged_df = df.withColumns({flag_cols[key]: flag for key, flag in flags.items()})
    row_exprs = (
        {
            "detector": detector,
            "setting": float(setting),
            "n_flagged": expr(f"count_if({name} = 1)"),
        }
        | _confusion_aggregates(name, label)
        for (detector, setting), name in flag_cols.items()
    )
    return (
        flagged_df.select(inline_rows(row_exprs))
        .drop("tn")
        .withColumns(precision_recall_f1())
    )


def flag_summary(
    df: DataFrame, flags: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(keys..., flag_name, n_rows, n_positive, positive_rate)`` over the rows where each flag is 0 or 1."""
    row_exprs = (
        {
            "flag_name": name,
            "n_rows": count_if(col(flag).isin(0, 1)),
            "n_positive": count_if(col(flag) == 1),
        }
        for name, flag in flags.items()
    )
    return (
        df.groupBy(*keys)
        .agg(inline_rows(row_exprs))
        .withColumn("positive_rate", try_divide("n_positive", "n_rows"))
    )


def flag_overlap(df: DataFrame, flags: Sequence[str], label: str = LABEL) -> DataFrame:
    """Count rows, anomalies and normals for every combination of flag values, including those with no rows."""
    counts_df = df.groupBy(*flags).agg(
        count("*").alias("n_rows"),
        count_if(is_anomalous(label)).alias("n_anomalies"),
        count_if(is_normal(label)).alias("n_normals"),
    )
    count_cols = counts_df.columns[len(flags) :]
    combinations = (
        dict(zip(flags, values))
        for values in itertools.product((0, 1), repeat=len(flags))
    )
    zeros_df = df.sparkSession.range(1).select(
        inline_rows(combinations), *(lit(0).alias(name) for name in count_cols)
    )
    return (
        counts_df.unionByName(zeros_df)
        .groupBy(*flags)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def rule_attribution(
    df: DataFrame, rules: Mapping[str, Column], label: str = LABEL
) -> DataFrame:
    """Compute each rule's hit counts and precision, including counts of the rows that no other rule matches."""
    is_exclusive = sum(as_flag(condition) for condition in rules.values()) == 1
    row_exprs = (
        {
            "rule_name": name,
            "n_hits": count_if(condition),
            "n_anomalies": count_if(condition & is_anomalous(label)),
            "n_normals": count_if(condition & is_normal(label)),
            "n_sole_hits": count_if(condition & is_exclusive),
            "n_sole_anomalies": count_if(
                condition & is_exclusive & is_anomalous(label)
            ),
        }
        for name, condition in rules.items()
    )
    precision = safe_divide(col("n_anomalies"), col("n_anomalies") + col("n_normals"))
    return df.select(inline_rows(row_exprs)).withColumn("precision", precision)


def _confusion_aggregates(flag: str, label: str) -> dict[str, Column]:
    return {
        cell: expr(f"count_if(`{label}` = {actual} AND `{flag}` = {predicted})")
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }
