"""Evaluate a model against a simple baseline on held-out data."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from shelfledger.operators.sequences import with_running_total
from shelfledger.storage.locations import Location
from shelfledger.storage.scratch import temporary_steps

log = logging.getLogger(__name__)

_EVALUATION_FILE = "evaluation.json"


@dataclass(frozen=True)
class Evaluation:
    """Metric values for a model and its baseline. Both are None if there is no usable test data."""

    metric: str
    model: float | None
    baseline: float | None
    test_rows: int

    def report(self, folder: Location) -> None:
        """Log the metrics and save them as JSON alongside the predictions."""
        log.info(
            "%s on %d test rows: model %s, baseline %s",
            self.metric,
            self.test_rows,
            self.model,
            self.baseline,
        )
        (folder / _EVALUATION_FILE).publish_text(json.dumps(asdict(self)))

    @classmethod
    def read(cls, folder: Location) -> Evaluation:
        return cls(**json.loads((folder / _EVALUATION_FILE).read_text()))


def area_under_curve(df: DataFrame, score_col: str, label_col: str) -> Evaluation:
    """Compute ROC AUC: the probability that a positive row scores higher than a negative one. Ties count as half."""
    counts_by_score = df.groupBy(score_col).agg(
        count_if(col(label_col)).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    negatives_below = col("running_total") - col("negatives") / 2
    totals = (
        zeroifnull(F.sum(value))
        for value in ("positives", "negatives", col("positives") * negatives_below)
    )
    with temporary_steps(df.sparkSession):
        positives, negatives, u_statistic = (
            with_running_total(counts_by_score, [], [score_col], col("negatives"))
            .agg(*totals)
            .first()
        )
    auc, baseline_auc = (
        (u_statistic / (positives * negatives), 0.5)
        if positives and negatives
        else (None, None)
    )
    return Evaluation(
        "area under the ROC curve", auc, baseline_auc, positives + negatives
    )
