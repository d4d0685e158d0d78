"""Finding, ordering and replacing spans of a text with built-in functions only.

A span is a struct of `kind`, `start` and `end`, in code points from zero with the end exclusive.
No step takes time that grows with the square of a text's length or of its number of spans.
"""

import codecs
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

Expression = Callable[[Column], Column]
TextSlicer = Callable[[Column, Column], Column]


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def bind(value: Column, use: Expression) -> Column:
    """`use(value)` with `value` computed once per row, even if a lambda in `use` refers to it."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, in one pass per power of two of the length."""

    def widen(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, at: F.coalesce(
                combine(total, F.get(totals, at - stride)), total
            ),
        )

    def scan(bound: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(bound) + 1).cast("int"))
        strides = F.transform(powers, lambda power: F.pow(2, power).cast("int"))
        return F.aggregate(strides, bound, widen)

    return bind(values, scan)


def find(
    text: Column, kind: str, pattern: str, accept: Expression | None = None
) -> Column:
    """The spans of the leftmost, non-overlapping matches of `pattern` that pass `accept`.

    A rejected match still uses up its characters. The pattern must not match the empty string.
    """
    accepted = accept or (lambda match: F.lit(True))

    def span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.when(accepted(match), F.struct(F.lit(kind), start, end))

    def locate(matches: Column) -> Column:
        # No function reports where matches lie, but they alternate with the gaps between them.
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        steps = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        located = F.array_compact(
            F.zip_with(matches, prefix_scan(steps, operator.add), span)
        )
        return F.when(F.exists(matches, accepted), located.cast(SPANS_TYPE)).otherwise(
            empty_spans()
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans by their start, and then in the order of `kinds`."""
    keyed = F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            F.array_position(F.lit(list(kinds)), span["kind"]).alias("rank"),
            span.alias("span"),
        ),
    )
    return F.sort_array(keyed)["span"]


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """The spans as `kind:start:end`, joined by commas."""
    each = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(each, ",")


def with_text_slicer(text: Column, use: Callable[[TextSlicer], Column]) -> Column:
    """`use(cut)`, where `cut(start, end)` gives that part of the text without walking up to it."""

    def use_code_points(code_points: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            part = F.substring(code_points, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        return use(cut)

    return bind(F.encode(text, "UTF-32"), use_code_points)


def merge_overlapping_spans(spans: Column) -> Column:
    """Ordered spans with every overlapping run joined into its first span."""

    def join_runs(ordered: Column, reach: Column) -> Column:
        firsts = F.array_compact(
            F.transform(
                ordered,
                lambda span, at: F.when(span.start >= _previous_or_zero(reach, at), at),
            )
        )

        def stretch(firsts: Column) -> Column:
            ends = F.array_append(F.slice(firsts, 2, F.size(firsts)), F.size(ordered))
            return F.zip_with(
                firsts,
                F.slice(ends, 1, F.size(firsts)),
                lambda first, end: ordered[first].withField(
                    "end", _previous_or_zero(reach, end)
                ),
            )

        return bind(firsts, stretch)

    return bind(
        spans,
        lambda ordered: bind(
            prefix_scan(ordered["end"], F.greatest),
            lambda reach: join_runs(ordered, reach),
        ),
    )


def replace(text: Column, spans: Column, replacement: Expression) -> Column:
    """The text with `replacement(span)` in place of each of the ordered spans.

    Overlapping spans are replaced as one. A text without spans, or a null one, stays as it is.
    """

    def rebuild(cut: TextSlicer, apart: Column) -> Column:
        def end_before(at: Column) -> Column:
            return F.coalesce(F.get(apart, at - 1)["end"], F.lit(0))

        pieces = F.transform(
            apart,
            lambda span, at: F.concat(
                cut(end_before(at), span.start), replacement(span)
            ),
        )
        return F.concat(
            F.array_join(pieces, ""), cut(end_before(F.size(apart)), F.length(text))
        )

    rebuilt = bind(
        merge_overlapping_spans(spans),
        lambda apart: with_text_slicer(text, lambda cut: rebuild(cut, apart)),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def _previous_or_zero(values: Column, at: Column) -> Column:
    return F.coalesce(F.get(values, at - 1), F.lit(0))
