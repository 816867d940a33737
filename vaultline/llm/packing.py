"""Batches of similar lengths: bucket bounds that waste the least padding, and token budgets inside each bucket."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.token_ids import tokenizer_file, word_tokens
from vaultline.session import materialize

#: Rows of a bucket that one task numbers.
SLICE = 4096


def bucket_bounds(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The at most ``buckets`` upper bounds for which padding every length to its bound adds the fewest tokens.

    ``lengths`` ascend and ``counts`` says how often each occurs.  With ``best[i]`` the least padding for the first i
    lengths in one bucket less, the padding up to length x is the smallest of lines over x with slope ``-rows before
    i``.  Slopes fall and x grows, so the best line only moves forward: each bucket takes one pass over the lengths.
    """
    rows, tokens = [0], [0]
    for length, count in zip(lengths, counts):
        rows.append(rows[-1] + count)
        tokens.append(tokens[-1] + length * count)
    best, choices = [0.0] + [float("inf")] * len(lengths), []
    for _ in range(min(buckets, len(lengths))):
        after, choice, lines = [0.0], [0], deque()
        for j, x in enumerate(lengths, 1):
            if best[j - 1] < float("inf"):
                line = (-rows[j - 1], best[j - 1] + tokens[j - 1], j - 1)
                while len(lines) > 1 and _useless(lines[-2], lines[-1], line):
                    lines.pop()
                lines.append(line)
            while len(lines) > 1 and lines[1][0] * x + lines[1][1] <= lines[0][0] * x + lines[0][1]:
                lines.popleft()
            slope, base, start = lines[0]
            after.append(slope * x + base + x * rows[j] - tokens[j])
            choice.append(start)
        best = after
        choices.append(choice)
    bounds, end = [], len(lengths)
    for choice in reversed(choices):
        if end:
            bounds.append(lengths[end - 1])
            end = choice[end]
    return bounds[::-1]


def _useless(a: tuple, b: tuple, c: tuple) -> bool:
    """Whether line b is nowhere below both a and c; slopes fall from a to c."""
    return (c[1] - a[1]) * (a[0] - b[0]) <= (b[1] - a[1]) * (a[0] - c[0])


def token_counts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens`` of every row under a tokenizer; a NULL text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(model)
        for batch in batches:
            sizes = []
            for start in range(0, len(batch), 500):
                sizes += [len(ids) // 4 for ids in encoder.of(batch.column(1).slice(start, 500).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names=["id", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long")


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str = "word_bpe_49k.json",
         tokenizer_dir: str | None = None, buckets: int = 16, token_budget: int = 65_536, multiple: int = 8) -> DataFrame:
    """Give every text a length bucket and a batch.

    Lengths in tokens, rounded up to ``multiple``, form one histogram over all rows; the bucket bounds are the best for
    it.  A batch holds texts of one bucket and at most ``token_budget`` tokens with padding; a longer text is a batch
    of its own.  Nothing is cut or left out.  Rows of a bucket are numbered in slices whose sizes are summed first, so
    a length that a third of all rows share is no single task's work.

    NULL and empty texts have no tokens and go to the shortest bucket.  Rows with NULL or repeated ids are packed like
    any other; other columns are ignored; an empty table gives an empty result.

    Returns ``<id_col>, n_tokens, bucket`` (padded length)``, batch`` (number within the bucket)``, position`` (within
    the batch).
    """
    rounded = F.greatest(F.ceil(F.col("n_tokens") / multiple), F.lit(1)) * multiple
    sized = materialize(
        token_counts(docs, tokenizer_file(tokenizer, tokenizer_dir), id_col, text_col)
        .withColumn("padded", rounded.cast("long")),
        "lengths",
    )
    histogram = sized.groupBy("padded").count().orderBy("padded").collect()
    bounds = bucket_bounds([r["padded"] for r in histogram], [r["count"] for r in histogram], buckets)
    total = sum(r["count"] for r in histogram)
    slices = F.pmod(F.xxhash64("id", "n_tokens", F.monotonically_increasing_id()), F.lit(max(1, total // SLICE)))
    placed = materialize(sized.select("id", "n_tokens", _bucket(bounds).alias("bucket"), slices.alias("slice")), "buckets")
    per_slice = placed.groupBy("bucket", "slice").count()
    before = Window.partitionBy("bucket").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slice.select("bucket", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("bucket", "slice").orderBy("n_tokens", "id")
    numbered = placed.withColumn("n", F.row_number().over(within) - 1).join(starts, ["bucket", "slice"])
    number, room = F.col("n") + F.col("start"), F.greatest(F.floor(F.lit(token_budget) / F.col("bucket")), F.lit(1))
    return numbered.select(
        F.col("id").alias(id_col), "n_tokens", "bucket", F.floor(number / room).alias("batch"), (number % room).alias("position")
    )


def _bucket(bounds: list[int]) -> Column:
    """The smallest bound that holds ``padded``."""
    out = F.lit(None).cast("long")
    for bound in reversed(bounds):
        out = F.when(F.col("padded") <= bound, F.lit(bound).cast("long")).otherwise(out)
    return out
