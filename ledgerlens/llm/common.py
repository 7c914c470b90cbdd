"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_path

#: A run of ASCII white space, in Java and Python patterns alike.
SPACE = r"[\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint root and read it back.

    The lineage ends at the stored files, so a lost executor costs no earlier
    stage, and several later steps read the table without computing it again.
    """
    path = fresh_path(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole(docs: DataFrame, **extra: Column) -> DataFrame:
    """All columns packed into one struct ``doc`` beside working columns, so that no input name can clash with them.

    ``doc.*`` restores the rows.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       *[c.alias(name) for name, c in extra.items()])


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once per row, also where the optimizer moves the expression into a filter."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running result of ``combine`` over an array of whole numbers, such as running sums.

    An array that grows by one is copied at each step, so the values are taken in
    about as many parts as each part has values.
    """
    def grown(x: Column) -> Column:
        return F.aggregate(x, F.array().cast("array<bigint>"), lambda done, v: F.concat(done, F.array(
            F.coalesce(combine(F.get(done, F.size(done) - 1), v.cast("bigint")), v.cast("bigint")))))

    def joined(parts: Column) -> Column:
        before = let(grown(F.transform(parts, lambda p: F.get(p, F.size(p) - 1))), lambda x: F.slice(F.concat(F.array(F.lit(None).cast("bigint")), x), 1, F.size(x)))
        return F.flatten(F.zip_with(parts, before, lambda p, b: F.transform(p, lambda v: F.coalesce(combine(b, v), v))))

    step = F.greatest(F.ceil(F.sqrt(F.size(values))).cast("int"), F.lit(1))
    return F.when(F.size(values) > 0, let(F.transform(F.sequence(F.lit(1), F.size(values), step), lambda k: grown(F.slice(values, k, step))), joined)).otherwise(
        F.array().cast("array<bigint>"))


def span_text(spans: Column, order: list[str]) -> Column:
    """Spans as kind:start:end, by start and then kind in the given order, comma-joined."""
    ranks = F.array(*map(F.lit, order))
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], F.array_position(ranks, x["kind"]).alias("rank"), x["end"], x["kind"])))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
