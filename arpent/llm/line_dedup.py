"""Deduplicate lines shared by many documents, using an LSM-style index of line hashes.

Documents are added in batches to a :class:`LineIndex`, which records the first document seen with
each line as its owner. Occurrences in any other document are duplicates. Only built-in Spark
functions are used.
"""

import re
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from arpent.llm.frames import (
    MAX_BUCKETS,
    read_buckets,
    row_key,
    materialize,
    apply_findings,
    write_buckets,
)
from arpent.llm.text import evaluate_once, lines, lower_ascii, strip
from arpent.storage.folders import find_paths
from arpent.storage.scratch import new_scratch_path, generate_unique_name

LINES_PER_BUCKET = 4_000_000

_ENTRY_SCHEMA = "line_hash binary, doc_id bigint"
_RUN_NAME_PATTERN = re.compile(r"/level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+$")


@dataclass(frozen=True)
class SortedRun:
    """Index entries added by batches ``first`` through ``last``, bucketed and sorted by hash."""

    level: int
    first: int
    last: int
    entries: DataFrame


class LineIndex:
    """An index from each line hash seen so far to the first document that contained the line.

    Each batch adds a run at level 0, and ``fanout`` runs at one level are compacted into a single
    run at the next, so the run count is logarithmic in the batch count. All runs use the same
    bucketing: a batch is shuffled once, then sort-merge joined to each run without a new shuffle.

    Runs are immutable. Reopening ``folder`` resumes after the last completed batch, using the
    original bucket count. Runs superseded by compaction are ignored but not deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int, fanout: int = 3):
        if fanout < 2:
            raise ValueError("Compaction needs a fanout of at least 2.")
        self.spark = spark
        self.folder = folder
        self.buckets = buckets
        self.fanout = fanout
        self.runs: list[SortedRun] = []
        self._resume()

    @property
    def batches(self) -> int:
        """The number of batches added so far."""
        return self.runs[-1].last + 1 if self.runs else 0

    def add(self, batch: DataFrame) -> DataFrame:
        """Add ``(line_hash, doc_id)`` rows and return the new lines, each with its largest id."""
        new_entries = batch.groupBy("line_hash").agg(
            F.max("doc_id").cast("bigint").alias("doc_id")
        )
        for run in self.runs:
            new_entries = new_entries.join(
                run.entries.hint("merge"), "line_hash", "left_anti"
            )
        new_run = self._write(new_entries, 0, self.batches, self.batches)
        self.runs.append(new_run)
        self._compact()
        return new_run.entries

    def entries(self) -> DataFrame:
        """Return ``(line_hash, doc_id)`` for every line. Each line appears in exactly one run."""
        run_dfs = [run.entries for run in self.runs] or [
            self.spark.createDataFrame([], _ENTRY_SCHEMA)
        ]
        return reduce(DataFrame.unionByName, run_dfs)

    def _compact(self) -> None:
        while (
            len(level_runs := [r for r in self.runs if r.level == self.runs[-1].level])
            >= self.fanout
        ):
            merged_df = reduce(
                DataFrame.unionByName, (run.entries for run in level_runs)
            )
            run = self._write(
                merged_df,
                level_runs[0].level + 1,
                level_runs[0].first,
                level_runs[-1].last,
            )
            self.runs[-len(level_runs) :] = [run]

    def _write(
        self, entries: DataFrame, level: int, first: int, last: int
    ) -> SortedRun:
        run_name = f"level{level}-batches{first}to{last}-buckets{self.buckets}-{generate_unique_name()}"
        bucketed_df = write_buckets(
            entries, f"{self.folder}/{run_name}", "line_hash", self.buckets
        )
        return SortedRun(level, first, last, bucketed_df)

    def _resume(self) -> None:
        success_markers = find_paths(self.spark, self.folder, "level*/_SUCCESS")
        run_paths = [marker.removesuffix("/_SUCCESS") for marker in success_markers]
        run_metadata = [
            (*map(int, _RUN_NAME_PATTERN.search(path).groups()), path)
            for path in run_paths
        ]
        for level, first, last, buckets, path in sorted(
            run_metadata, key=lambda r: (r[1], -r[0])
        ):
            if first == self.batches:
                self.buckets = buckets
                entries = read_buckets(
                    self.spark, path, _ENTRY_SCHEMA, "line_hash", buckets
                )
                self.runs.append(SortedRun(level, first, last, entries))


def hash_lines(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Return ``(doc_id, text_hash, position, line_hash)`` for each sufficiently long line.

    Lines are normalized by trimming whitespace and lowercasing ASCII letters. Those with at least
    ``min_length`` code points after normalization are kept and identified by a 128-bit hash.
    """
    trimmed_lines = transform(lines("text"), strip)
    return (
        docs.select(*row_key(), "text")
        .select(
            "doc_id", "text_hash", posexplode(trimmed_lines).alias("position", "line")
        )
        .filter(length("line") >= min_length)
        .withColumn("line_hash", unhex(md5(lower_ascii(col("line")))))
        .drop("line")
    )


def drop_common_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    batches: int = 4,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from all but the largest id.

    Returns every row with its ``text`` cleaned; ``with_counts`` adds ``n_lines`` (before removal)
    and ``n_dropped``. The corpus is indexed in ``batches`` id ranges, in descending order. The
    number of batches does not affect the result.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id
    count as one document, and null ids sort lowest. The owning document keeps all its occurrences
    of a line. Text length is not limited. Existing columns named like the count columns are
    overwritten, and empty input produces empty output.
    """
    spark = docs.sparkSession
    occurrences = materialize(hash_lines(docs, min_length))
    buckets = max(
        spark.sparkContext.defaultParallelism, occurrences.count() // LINES_PER_BUCKET
    )
    index = LineIndex(
        spark, new_scratch_path(spark, "lines"), min(buckets, MAX_BUCKETS)
    )
    for batch in _split_by_descending_id(occurrences, batches):
        index.add(batch)

    is_owner = (col("line_hash") == col("held")) & col("doc_id").eqNullSafe(
        col("holder")
    )
    duplicates = materialize(
        occurrences.join(index.entries().toDF("held", "holder"), is_owner, "left_anti")
    )
    non_owner_counts = (
        duplicates.select("line_hash", "doc_id").distinct().groupBy("line_hash").count()
    )
    common_lines = materialize(
        non_owner_counts.filter(col("count") + 1 >= min_documents).select("line_hash")
    )
    dropped_positions = materialize(
        duplicates.join(common_lines, "line_hash", "left_semi")
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("position").alias("positions"))
    )
    return apply_findings(docs, dropped_positions, partial(_remove_lines, with_counts))


def _split_by_descending_id(df: DataFrame, batches: int) -> list[DataFrame]:
    quantiles = [i / batches for i in range(batches)]
    bounds = df.agg(percentile_approx("doc_id", quantiles, 100)).first()[0] or []
    batch_dfs, remaining_df = [], df
    for bound in sorted(set(bounds[1:]), reverse=True):
        batch_dfs.append(remaining_df.filter(col("doc_id") >= bound))
        remaining_df = df.filter((col("doc_id") < bound) | isnull("doc_id"))
    return [*batch_dfs, remaining_df]


def _remove_lines(with_counts: bool, docs: DataFrame, dropped: Column) -> DataFrame:
    def rebuild_text(doc_lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(doc_lines) - 1), dropped.positions
        )
        return array_join(
            transform(kept_positions, lambda position: doc_lines[position]), "\n"
        )

    cleaned_text = when(dropped.isNull(), col("text")).otherwise(
        evaluate_once(lines("text"), rebuild_text)
    )
    count_columns = {
        "n_lines": size(lines("text")).cast("bigint"),
        "n_dropped": coalesce(array_size(dropped.positions), lit(0)).cast("bigint"),
    }
    return docs.withColumns(
        {"text": cleaned_text} | (count_columns if with_counts else {})
    )
