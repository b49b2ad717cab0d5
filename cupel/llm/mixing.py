"""Mix data sources to target weights using only built-in Spark expressions.

Each source gets a word budget. It contributes as many full epochs as fit, followed by documents in
a deterministic random order until the budget is met exactly. Only keys and sizes are sorted to find
that cutoff. Documents are then compared against it without sorting their text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    sign,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cupel.functions.columns import quote_identifiers, column, unique_column_name
from cupel.operators.ranking import sorted_with_rank
from cupel.operators.skew import adaptive_join
from cupel.session import get_shuffle_partitions
from cupel.sources.workspace import Workspace

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_RANGES_PER_PARTITION = 8


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null text."""
    return coalesce(regexp_count(text, lit(_WORD)), lit(0)).cast("bigint")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    The total budget is ``volume`` times the corpus word count, split in proportion to ``weights``.
    Weights are either a mapping by source name, where unlisted sources get 0, or a list assigned
    round-robin to the sources in code point order, nulls last. Each source is capped at
    ``max_epochs`` times its size, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0
    key: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )

    def allot(
        self, workspace: Workspace, docs: DataFrame, into: str = "share"
    ) -> DataFrame:
        """Add a struct column describing each row's allocation in the mix.

        The struct holds the row's ``size`` in words, its source's ``source_size`` and ``target``,
        and ``taken``: the words in its full ``copies`` plus, for a row at the cutoff, its first
        ``extra_words``. Per source, ``taken`` sums to the rounded target regardless of
        partitioning.

        Null is treated as a regular source, and null or empty texts have size 0. Rows with the same
        source, key and text get the same allocation: at the cutoff they split the remaining budget
        equally, rounded down. Preserves all rows and modifies only the ``into`` column.
        """
        join_key = unique_column_name(docs, "_source")
        cutoff_col = unique_column_name(docs, "_cut")
        cutoffs = self._cuts(workspace, docs).select(
            col("source").alias(join_key), struct("*").alias(cutoff_col)
        )
        joined = adaptive_join(
            docs.withColumn(join_key, self._source()), cutoffs, [join_key]
        )

        size = word_count(column(self.text))
        sort_key = self._lot()
        cutoff = col(cutoff_col)
        copies = cutoff["epochs"] + when(sort_key < cutoff["lot"], 1).otherwise(0)
        extra_words = when(sort_key == cutoff["lot"], cutoff["words"]).otherwise(0)
        allocation = struct(
            size.alias("size"),
            cutoff["source_size"].alias("source_size"),
            cutoff["target"].alias("target"),
            (copies * size + extra_words).alias("taken"),
            copies.alias("copies"),
            extra_words.alias("extra_words"),
        )
        return joined.select(
            *quote_identifiers(docs.drop(into).columns), allocation.alias(into)
        )

    def apply(
        self, workspace: Workspace, docs: DataFrame, into: str | None = None
    ) -> DataFrame:
        """Return the mixed corpus, with one copy of each row per epoch that samples it.

        All columns are kept. The text at a source's cutoff is truncated after its last allocated
        word, and texts without words are dropped. If ``into`` is set, the sampled text is written
        to that column and the original is preserved.
        """
        allocation_col = unique_column_name(docs, "_share")
        epoch_col = unique_column_name(docs, "_epoch")
        copies = col(allocation_col)["copies"]
        extra_words = col(allocation_col)["extra_words"].cast("int")
        text = column(self.text)
        num_epochs = (copies + sign(extra_words)).cast("int")
        truncated = array_join(
            F.slice(split(text, _WORD_END, extra_words + 1), 1, extra_words), ""
        )
        return (
            self.allot(workspace, docs, allocation_col)
            .filter(text.rlike(_WORD))
            .filter(num_epochs > 0)
            .withColumn(epoch_col, explode(sequence(lit(1), num_epochs)))
            .withColumn(
                into or self.text,
                when(col(epoch_col) > copies, truncated).otherwise(text),
            )
            .drop(allocation_col, epoch_col)
        )

    def _source(self) -> Column:
        """Encode the source as a non-null join key that sorts the null source last."""
        prefixed = concat(lit("="), column(self.source).cast("string"))
        return coalesce(prefixed, lit("null"))

    def _lot(self) -> Column:
        """Return the seeded hash used as each row's random sort key."""
        return xxhash64(lit(self.seed), column(self.key), column(self.text))

    def _cuts(self, workspace: Workspace, docs: DataFrame) -> DataFrame:
        """Compute each source's number of full ``epochs`` and the cutoff of its partial epoch.

        The cutoff is a sort key (``lot``) and the number of ``words`` to take from each row with
        that key.
        """
        word_counts = docs.select(
            self._source(), self._lot(), word_count(column(self.text))
        )
        doc_sizes = workspace.materialize(word_counts.toDF("source", "lot", "size"))
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = workspace.materialize(self._weighed(source_sizes))
        budgets = self._with_targets(sources).selectExpr(
            "source",
            "source_size",
            "target",
            "bigint(round(target)) div greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS rest",
        )
        cutoff_rows = (
            _remaining_budgets(doc_sizes, budgets)
            .filter("words_left > 0 AND words_left <= size")
            .selectExpr("source", "lot", "words_left div repeats AS words")
        )
        cutoffs = workspace.materialize(
            budgets.drop("rest").join(cutoff_rows, "source", "left")
        )
        workspace.release(doc_sizes, sources)
        return cutoffs

    def _weighed(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            source_keys = lit(
                ["null" if name is None else f"={name}" for name in self.weights]
            )
            weight_map = map_from_arrays(
                source_keys, lit(list(map(float, self.weights.values())))
            )
            weight = coalesce(try_element_at(weight_map, "source"), lit(0.0))
            return sources.withColumn("weight", weight)
        weight_index = ((col("turn") - 1) % len(self.weights)).cast("int")
        weight = get(lit(list(map(float, self.weights))), weight_index)
        return sorted_with_rank(sources, ["source"], "turn").withColumn(
            "weight", weight
        )

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Add each source's ``target`` word count using water-filling.

        Increases the words per unit of weight until the uncapped sources fill the remaining budget.
        """
        size = col("source_size").cast("double")
        weight = col("weight")
        capacity, level = self.max_epochs * size, 0.0
        while True:
            is_capped = capacity <= level * weight
            remaining = self.volume * F.sum(size) - F.sum(
                when(is_capped, capacity).otherwise(0.0)
            )
            next_level = sources.agg(
                try_divide(remaining, F.sum(when(~is_capped, weight)))
            ).first()[0]
            if next_level is None or next_level <= level:
                return sources.withColumn("target", least(capacity, level * weight))
            level = next_level


def _remaining_budgets(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each sort key (``lot``), subtract all preceding sizes from its source's ``rest`` budget.

    Sort keys are uniformly distributed, so their leading bits split each source into even buckets.
    The prefix sum is the total of the preceding buckets plus a running sum within the bucket, so no
    single task has to sort an entire source.
    """
    bucket_bits = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(doc_sizes.sparkSession)
    ).bit_length()
    bucketed = doc_sizes.withColumn("range", shiftright("lot", 64 - bucket_bits))

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("size")

    bucket_budgets = (
        bucketed.groupBy("source", "range")
        .agg(F.sum("size").alias("size"))
        .join(budgets.select("source", "rest"), "source")
        .select(
            "source",
            "range",
            (col("rest") - sum_preceding("range", "source")).alias("rest"),
        )
    )
    return (
        bucketed.groupBy("source", "range", "lot")
        .agg(F.sum("size").alias("size"), count("*").alias("repeats"))
        .join(bucket_budgets, ["source", "range"])
        .withColumn("words_left", col("rest") - sum_preceding("lot", "source", "range"))
    )
