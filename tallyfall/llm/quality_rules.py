"""Quality filtering with two fixed rules and a learned decision list, applied using built-in Spark functions."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfall.llm.decision_lists import DecisionList
from tallyfall.llm.frames import labelled_sample, unique_column_name
from tallyfall.llm.text_statistics import text_ratios, with_text_statistics

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Rejects short or highly repetitive texts, and classifies the rest with the ``learned`` decision list."""

    min_words: int = 50
    max_repeat_percent: int = 50
    learned: DecisionList = DecisionList()

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = 10_000,
    ) -> "QualityRules":
        """Sample up to ``max_rows`` labelled documents and fit the decision list on those that pass the fixed rules.

        Label 1 means keep. Only the sample's features are collected, not its text. With no training examples, the
        list keeps everything.
        """
        statistics = F.col("statistics")
        ratios = text_ratios(statistics)
        sample = with_text_statistics(
            labelled_sample(docs, labels, label, max_rows), "statistics"
        )
        rows = sorted(
            sample.where(~self._fails(statistics))
            .select("doc_id", "label", *ratios.values())
            .collect()
        )
        table = np.array([row[1:] for row in rows], float).reshape(
            len(rows), 1 + len(ratios)
        )
        return replace(
            self,
            learned=DecisionList.learn(
                dict(zip(ratios, table.T[1:], strict=True)), table[:, 0] == 1
            ),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the ``REPORTED_COUNTS`` columns, ``base_failed``, ``kept``, and the matching learned ``rule``, if any.

        A null or empty text has no words and fails. Rows are evaluated independently, so duplicates get the same
        result. Other columns pass through, except that any with the same name as an output column are replaced.
        """
        stats_col = unique_column_name(docs, "statistics")
        statistics = F.col(stats_col)
        ratios = text_ratios(statistics)
        failed = self._fails(statistics)
        output_columns = {
            **{name: statistics[name] for name in REPORTED_COUNTS},
            "base_failed": failed,
            "kept": ~failed & self.learned.verdict(ratios),
            "rule": F.when(~failed, self.learned.reason(ratios)),
        }
        return (
            with_text_statistics(docs, stats_col)
            .withColumns(output_columns)
            .drop(stats_col)
        )

    def _fails(self, statistics: Column) -> Column:
        n_words = statistics["n_words"]
        return (n_words < self.min_words) | (
            100 * statistics["n_repeat_words"] > self.max_repeat_percent * n_words
        )
