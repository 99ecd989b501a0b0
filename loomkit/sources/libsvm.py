"""LIBSVM lines (``label index:value ...``) to a label and a fixed-width feature array.

The width is declared, never inferred, so reading needs no extra pass over
the data. A line is split once at white space; each pair is checked and typed by
itself, so a line may be as long as it likes. A line that breaks the format is
rejected with a reason instead of failing the job.

* ``format``: the line is not a decimal label followed by
  ``integer:decimal`` pairs separated by white space;
* ``index``: an index lies outside 1..width;
* ``order``: the indices are not strictly increasing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def parse_libsvm(lines: DataFrame, width: int = 10) -> DataFrame:
    """Add label, features (``width`` doubles, index i at position i-1, zeros elsewhere) and reason."""
    parts = F.array_remove(F.split("value", r"\s+"), "")
    label, pairs = F.get("_parts", F.lit(0)), F.slice("_parts", 2, F.greatest(F.size("_parts"), F.lit(1)))
    well_formed = F.forall(pairs, lambda p: p.rlike(rf"^[0-9]+:{NUMBER}\z"))
    index = lambda p: F.substring_index(p, ":", 1).try_cast("int")
    value = lambda p: F.substring_index(p, ":", -1).cast("double")
    split = lines.withColumn("_parts", parts).withColumn("_ok", F.coalesce(label.rlike(rf"^{NUMBER}\z") & well_formed, F.lit(False)))
    # Lines with more pairs than features hold a wrong index or a wrong order; these need no values.
    typed = split.withColumn("_indices", F.when(F.col("_ok"), F.transform(pairs, index)))
    reason = (
        F.when(~F.col("_ok"), F.lit("format"))
        .when(F.exists("_indices", lambda i: i.isNull() | (i < 1) | (i > width)), F.lit("index"))
        .when(F.col("_indices") != F.array_sort(F.array_distinct("_indices")), F.lit("order"))
    )
    judged = typed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    filled = judged.withColumn("label", F.when(valid, label.cast("double"))).withColumn("_values", F.when(valid, F.transform(pairs, value)))
    at = lambda i: F.coalesce(F.get("_values", (F.array_position("_indices", i) - 1).cast("int")), F.lit(0.0))
    features = F.when(valid, F.array(*[at(i) for i in range(1, width + 1)]))
    return filled.withColumn("features", features).select(*lines.columns, "reason", "label", "features")


def scan_libsvm(lines: DataFrame, width: int = 10) -> DataFrame:
    """label double, features array<double> of every valid line."""
    parsed = parse_libsvm(lines, width)
    return parsed.select(F.inline(F.when(F.col("reason").isNull(), F.array(F.struct("label", "features")))))
