"""Feed specs: a conversion is a bundle of operator parameters.

``run_feed`` applies a spec to the raw line table in a fixed stage order::

    select files → current lines → skip lines → keep lines → stop → tokenize
    → fields → unpivot → transform → fill down → context → drop rows
    → outputs (fan out, drop outputs) → facts

The order carries meaning: skipped lines never stop a file, a transform can
return null to mean "inherit" before the fill-down, and rows are dropped
after the fill-down so a dropped heading still passes its values on.

Column-valued parameters are callables, so a spec can be declared before a
Spark session exists.  Any callable may be a user's own rule returning a
``Column`` (a ``pandas_udf`` result fits too).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeeds.operators.filters import drop_where
from tidyfeeds.operators.lines import (
    drop_blank_lines,
    drop_lines_containing,
    keep_lines_containing,
    tokenize_lines,
)
from tidyfeeds.operators.ordered import fill_down as fill_down_op
from tidyfeeds.operators.ordered import stop_at_marker
from tidyfeeds.operators.reshape import fan_out
from tidyfeeds.schema import FACT_TYPES, conform_facts
from tidyfeeds.functions.paths import LAYOUTS
from tidyfeeds.sources.landing import current_lines, files_where, with_path_fields

ColumnMap = Callable[[], Mapping[str, Column]]


@dataclass(frozen=True)
class FeedSpec:
    """Parameters of one conversion.

    ``outputs`` returns one mapping per output record of a line (fan-out);
    keys are fact columns or extra ``keys``; ``_keep`` drops one record.
    ``after_outputs`` and ``keep_output`` are evaluated on each output
    record, after the fan-out.
    With ``facts=False`` the result of the stages is passed to ``project``
    instead of the fact schema.
    """

    name: str
    source: str | None = None
    stem: str | None = None
    name_regex: str | None = None
    use_path_info: bool = True
    require_layout: bool = True
    layouts: tuple = LAYOUTS
    skip_words: tuple[str, ...] = ()
    skip_blank: bool = False
    keep_words: tuple[str, ...] = ()
    stop_words: tuple[str, ...] = ()
    separator: str | None = None
    fields: ColumnMap | None = None
    unpivot: Callable[[DataFrame], DataFrame] | None = None
    transform: ColumnMap | None = None
    fill_down: tuple[str, ...] = ()
    context: ColumnMap | None = None
    drop_rows: Callable[[], Column] | None = None
    constants: Mapping[str, object] = field(default_factory=dict)
    outputs: Callable[[], Sequence[Mapping[str, Column]]] | None = None
    after_outputs: ColumnMap | None = None
    keep_output: Callable[[], Column] | None = None
    keys: tuple[str, ...] = ()
    facts: bool = True
    project: Callable[[DataFrame], DataFrame] | None = None

    def with_(self, **changes) -> FeedSpec:
        return replace(self, **changes)


def select_files(spec: FeedSpec, lines: DataFrame) -> DataFrame:
    return files_where(lines, spec.source, spec.stem, spec.name_regex)


def prepare_lines(spec: FeedSpec, lines: DataFrame, current: bool = False) -> DataFrame:
    """Stages up to the named fields (no fill-down, no outputs).

    ``lines`` are raw ``report_lines`` rows, or with ``current`` rows that
    already went through ``current_lines(..., with_path_info=True)`` (as
    staged once for a whole manifest run).
    """
    df = select_files(spec, lines)
    if not current:
        df = current_lines(df, with_path_info=spec.use_path_info, matched_only=spec.require_layout,
                           layouts=spec.layouts)
    else:
        if spec.use_path_info and spec.layouts != LAYOUTS:
            df = with_path_fields(df, spec.layouts)
        if spec.use_path_info and spec.require_layout:
            df = df.filter(F.col("matched"))
    df = drop_lines_containing(df, spec.skip_words)
    if spec.skip_blank:
        df = drop_blank_lines(df)
    if spec.keep_words:
        df = keep_lines_containing(df, spec.keep_words)
    if spec.stop_words:
        df = stop_at_marker(df, spec.stop_words)
    df = tokenize_lines(df, spec.separator)
    if spec.fields is not None:
        df = df.withColumns(dict(spec.fields()))
    return df


def rows_before_outputs(spec: FeedSpec, lines: DataFrame, current: bool = False) -> DataFrame:
    """All stages before the projection: the feed's working rows."""
    df = prepare_lines(spec, lines, current)
    if spec.unpivot is not None:
        df = spec.unpivot(df)
    if spec.transform is not None:
        df = df.withColumns(dict(spec.transform()))
    if spec.fill_down:
        df = fill_down_op(df, spec.fill_down)
    if spec.context is not None:
        df = df.withColumns(dict(spec.context()))
    if spec.drop_rows is not None:
        df = drop_where(df, spec.drop_rows())
    return df


def project_rows(spec: FeedSpec, df: DataFrame) -> DataFrame:
    """The output stage: fan out, drop single outputs, conform to the facts."""
    if not spec.facts:
        if spec.project is None:
            return df
        return spec.project(df)
    outputs = list(spec.outputs()) if spec.outputs is not None else [{}]
    constants = {k: F.lit(v) for k, v in spec.constants.items()}
    if len(outputs) == 1 and "_keep" not in outputs[0]:
        overrides = dict(constants)
        overrides.update(outputs[0])
        return conform_facts(df.withColumns(dict(overrides)), leading=spec.keys)
    df = fan_out(df, outputs, types=FACT_TYPES)
    # Columns computed once per output record (after the fan-out), so a
    # parse rule is compiled once instead of once per output.
    if spec.after_outputs is not None:
        df = df.withColumns(dict(spec.after_outputs()))
    if spec.keep_output is not None:
        df = df.filter(F.coalesce(spec.keep_output(), F.lit(False)))
    return conform_facts(df.withColumns(constants), leading=spec.keys)


def run_feed(spec: FeedSpec, lines: DataFrame, current: bool = False, prepared: bool = False) -> DataFrame:
    """Convert the spec's files of ``lines`` (raw ``report_lines`` rows, or
    current lines with ``current``).

    With ``prepared`` the rows have already been through the stages before
    the output, and only the output stage runs.
    """
    df = lines if prepared else rows_before_outputs(spec, lines, current)
    return project_rows(spec, df)
