"""Window functions over ordered groups that stay parallel under data skew.

``Window.partitionBy("cause")`` sends all rows of a cause to one task, and one cause or machine
may account for a third of a table. ``with_window_columns`` returns the same results as that window
without the straggler task:

1. Sample the input to find oversized groups and the boundaries that range-partition them into
   slices. Boundaries follow the data distribution, so even a burst within one second is split.
2. Add helper rows to each slice: a *seed* row with the aggregates of the other slices, and
   *lead-in* rows that overlap the end of the previous slice, for lags.
3. Run a standard window per slice, after a single shuffle, and drop the helper rows.

Sampling affects only the partitioning, never the results. If no group needs splitting, the plan
is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultlog.functions.columns import ColumnOrName, as_column
from faultlog.runtime.jvm import estimate_input_bytes
from faultlog.runtime.scratch import materialize
from faultlog.runtime.sizing import (
    MIN_SLICE_ROWS,
    is_small,
    get_shuffle_partitions,
    get_size_setting,
)

_MIN_SLICE_BYTES = 2 << 20
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 32
_MAX_OVERLAP_FRACTION = 1 / 8

_SLICE = "_slice"
_ROLE = "_role"
_ONLY_GROUP = "_only_group"
_SLICE_ENDS = "_slice_ends"
_LEAD_IN_STARTS = "_lead_in_starts"
_SEED_ROW, _LEAD_IN_ROW, _OWN_ROW = range(3)

_INCLUSIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_EXCLUSIVE_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """A sum, minimum or maximum over a frame that starts at the group's first row."""

    aggregate: Callable[[ColumnOrName], Column]
    value: Column
    frame: tuple[int, int]

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(window.rowsBetween(*self.frame))


@dataclass(frozen=True)
class Lookback:
    """A window expression that reads at most ``depth`` preceding rows."""

    depth: int
    over: Callable[[WindowSpec], Column]


def position() -> WindowAggregate:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


def group_sum(value: ColumnOrName) -> WindowAggregate:
    """Return the sum over the entire group."""
    return WindowAggregate(F.sum, as_column(value), _UNBOUNDED_FRAME)


def running_sum(value: ColumnOrName, *, inclusive: bool = True) -> WindowAggregate:
    """Return the running sum, including the current row if ``inclusive``."""
    return WindowAggregate(
        F.sum, as_column(value), _INCLUSIVE_FRAME if inclusive else _EXCLUSIVE_FRAME
    )


def running_min(value: ColumnOrName, *, inclusive: bool = True) -> WindowAggregate:
    """Return the running minimum, including the current row if ``inclusive``."""
    return WindowAggregate(
        F.min, as_column(value), _INCLUSIVE_FRAME if inclusive else _EXCLUSIVE_FRAME
    )


def running_max(value: ColumnOrName, *, inclusive: bool = True) -> WindowAggregate:
    """Return the running maximum, including the current row if ``inclusive``."""
    return WindowAggregate(
        F.max, as_column(value), _INCLUSIVE_FRAME if inclusive else _EXCLUSIVE_FRAME
    )


def lag_value(value: ColumnOrName, n: int = 1) -> Lookback:
    """Return the value ``n`` rows earlier, or null if there is no such row."""
    return Lookback(n, lambda window: F.lag(value, n).over(window))


def lag_values(value: ColumnOrName, n: int) -> Lookback:
    """Return an array of the previous ``n`` values, oldest first, padded with nulls."""
    return Lookback(
        n,
        lambda window: F.array(
            *(F.lag(value, offset).over(window) for offset in range(n, 0, -1))
        ),
    )


def trailing_mean(value: ColumnOrName, n: int, *, inclusive: bool = False) -> Lookback:
    """Return the moving average of the last ``n`` values, or null if there are fewer.

    The frame includes the current row only if ``inclusive``.
    """
    frame_start, frame_end = (1 - n, 0) if inclusive else (-n, -1)

    def compute_mean(window: WindowSpec) -> Column:
        frame = window.rowsBetween(frame_start, frame_end)
        return F.when(F.count(value).over(frame) == n, F.sum(value).over(frame) / n)

    return Lookback(-frame_start, compute_mean)


def with_window_columns(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    descending: bool = False,
    distinct: bool = False,
    cheap_to_reread: bool = False,
    **columns: WindowAggregate | Lookback,
) -> DataFrame:
    """Add ``columns``, computed over a window partitioned by ``by`` and sorted by ``order``.

    Args:
        df: The input. It must be deterministic across evaluations.
        by: Grouping columns. If empty, all rows form one group.
        order: Sort columns. Rows with equal sort keys always stay in the same slice.
        descending: Sort in descending order.
        distinct: Treat rows with equal group and sort keys as duplicates and keep only one.
            This needs no extra shuffle unless the sample shows heavy duplication.
        cheap_to_reread: Whether ``df`` is read directly from files. Other large inputs are
            materialized once, so that sampling does not recompute them.
    """
    plan = _WindowPlan(
        tuple(by) or (_ONLY_GROUP,), tuple(order), descending, distinct, columns
    )
    source, boundaries = df, None
    if not by:
        # Without grouping keys, slices are the only parallelism, so check even small inputs.
        source = materialize(df.withColumn(_ONLY_GROUP, F.lit(0)))
        boundaries = _sample_slice_boundaries(source, plan)
    elif not is_small(df):
        source = df if cheap_to_reread else materialize(df)
        boundaries = _sample_slice_boundaries(source, plan)

    if boundaries is None:
        result = plan.run(source, plan.by, plan.sort_keys)
    elif distinct and (boundaries.saw_many_copies or plan.counts_rows):
        # Deduplicate first, or the duplicates would skew the shuffle or inflate the sums.
        deduplicated = source.select(*df.columns).distinct()
        return with_window_columns(
            deduplicated, by, order, descending=descending, **columns
        )
    else:
        result = _annotate_slices(source, plan, boundaries)
    return result if by else result.drop(_ONLY_GROUP)


def slice_at_run_boundaries(
    df: DataFrame, by: Sequence[str], order: Sequence[str], is_run_start: Column
) -> tuple[DataFrame, list[str]]:
    """Split oversized groups only at the start of a run, so that no run spans two slices.

    Returns the rows and their slice key columns. Windows partitioned by those keys, and
    aggregations on a superset of them, share one shuffle. Rows with equal group and sort keys are
    deduplicated. ``df`` is scanned several times, so it should be read directly from files.
    """
    # A slice ends at its boundary row, so descending order keeps a run's first row with its run.
    reverse_plan = _WindowPlan(
        tuple(by), tuple(order), descending=True, distinct=True, columns={}
    )
    boundaries = (
        None
        if is_small(df)
        else _sample_slice_boundaries(df, reverse_plan, is_run_start)
    )
    keys = list(by)
    if boundaries is not None:
        source = df.distinct() if boundaries.saw_many_copies else df
        df = _assign_slice_ids(source, reverse_plan, boundaries, "left").select(
            *df.columns, _SLICE
        )
        keys.append(_SLICE)
    return reverse_plan.run(df, keys, [F.asc(name) for name in order]), keys


@dataclass(frozen=True)
class _WindowPlan:
    """The window expressions to compute, with their partitioning and sort order."""

    by: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool
    distinct: bool
    columns: Mapping[str, WindowAggregate | Lookback]

    @property
    def totals(self) -> dict[str, WindowAggregate]:
        return {
            name: expr
            for name, expr in self.columns.items()
            if isinstance(expr, WindowAggregate)
        }

    @property
    def counts_rows(self) -> bool:
        return any(agg.aggregate is F.sum for agg in self.totals.values())

    @property
    def depth(self) -> int:
        lookbacks = (
            expr for expr in self.columns.values() if isinstance(expr, Lookback)
        )
        return max((lookback.depth for lookback in lookbacks), default=0)

    @property
    def sort_keys(self) -> list[Column]:
        return [(F.desc if self.descending else F.asc)(name) for name in self.order]

    def precedes(self, point: Column, other: Column) -> Column:
        return point > other if self.descending else point < other

    def run(
        self, df: DataFrame, keys: Sequence[str], sort_keys: list[Column]
    ) -> DataFrame:
        """Evaluate the expressions over a standard window partitioned by ``keys``."""
        window = Window.partitionBy(*keys).orderBy(*sort_keys)
        if self.distinct:
            is_first_occurrence = F.rank().over(window) == F.row_number().over(window)
            df = (
                df.withColumn("_first", is_first_occurrence)
                .filter("_first")
                .drop("_first")
            )
        return df.withColumns(
            {name: expr.over(window) for name, expr in self.columns.items()}
        )


@dataclass(frozen=True)
class _SliceBoundaries:
    """The sort keys at which slices end and overlaps start, for each oversized group.

    There are about four boundaries per shuffle partition in total, regardless of data size.
    """

    table: DataFrame
    most_per_group: int
    saw_many_copies: bool


def _target_rows_per_slice(df: DataFrame, n_rows: int) -> int:
    """Return an even slice size, with a row- and byte-based minimum to justify the overhead."""
    spark = df.sparkSession
    n_slices = min(get_shuffle_partitions(spark) * _SLICES_PER_PARTITION, _MAX_SLICES)
    rows_for_min_bytes = max(
        n_rows * _MIN_SLICE_BYTES // max(estimate_input_bytes(df), 1),
        _SAMPLES_PER_SLICE,
    )
    min_rows = min(get_size_setting(spark, MIN_SLICE_ROWS), rows_for_min_bytes)
    return max(min_rows, n_rows // n_slices)


def _sample_slice_boundaries(
    df: DataFrame, plan: _WindowPlan, can_split: Column | bool = True
) -> _SliceBoundaries | None:
    """Pick every ``stride``-th sampled row satisfying ``can_split`` as a boundary of its group."""
    n_rows = df.count()
    rows_per_slice = _target_rows_per_slice(df, n_rows)
    if n_rows <= rows_per_slice:
        return None
    target_samples = max(_SAMPLES_PER_SLICE, round(plan.depth / _MAX_OVERLAP_FRACTION))
    stride = max(plan.depth, min(target_samples, rows_per_slice))

    sort_key = F.struct(*plan.order)
    candidates = F.sort_array(
        F.collect_set(F.when(F.lit(can_split), sort_key)), asc=not plan.descending
    )

    def select_from_slice_end(offset: int) -> Column:
        return F.filter(candidates, lambda _, index: (index + offset) % stride == 0)

    # An overlap spanning ``depth`` sampled rows always covers at least ``depth`` input rows.
    boundaries_df = (
        df.sample(min(1.0, stride / rows_per_slice), seed=0)
        .groupBy(*(F.col(name).alias(f"_cut_{name}") for name in plan.by))
        .agg(
            select_from_slice_end(1).alias(_SLICE_ENDS),
            select_from_slice_end(max(plan.depth, 1)).alias(_LEAD_IN_STARTS),
            (F.count("*") - F.size(F.collect_set(sort_key)) >= stride).alias(
                "_many_copies"
            ),
        )
        .filter(f"size({_SLICE_ENDS}) > 0 OR _many_copies")
    )
    # Collect to the driver so that every plan branch and task retry uses the same boundaries.
    collected = boundaries_df.toArrow()
    if collected.num_rows == 0:
        return None
    return _SliceBoundaries(
        table=df.sparkSession.createDataFrame(collected, boundaries_df.schema),
        most_per_group=max(len(ends) for ends in collected[_SLICE_ENDS]),
        saw_many_copies=any(collected["_many_copies"].to_pylist()),
    )


def _annotate_slices(
    df: DataFrame, plan: _WindowPlan, boundaries: _SliceBoundaries
) -> DataFrame:
    sliced = _assign_slice_ids(df, plan, boundaries, "left")
    padded = _with_overlap_rows(sliced, plan).select(*df.columns, _SLICE, _ROLE)

    # Aggregate inputs are null on overlap rows; seed rows supply the other slices' contribution.
    is_original = F.col(_ROLE) == _OWN_ROW
    agg_inputs = {
        f"_term_{name}": F.when(is_original, agg.value)
        for name, agg in plan.totals.items()
    }
    if agg_inputs:
        seed_rows = _compute_slice_offsets(
            _assign_slice_ids(df, plan, boundaries, "inner"), plan
        )
        padded = padded.withColumns(agg_inputs).unionByName(
            seed_rows, allowMissingColumns=True
        )
    aggregates = {
        name: replace(agg, value=F.col(f"_term_{name}"))
        for name, agg in plan.totals.items()
    }

    slice_plan = replace(plan, columns={**plan.columns, **aggregates})
    result = slice_plan.run(padded, [*plan.by, _SLICE], [F.col(_ROLE), *plan.sort_keys])
    return result.filter(is_original).drop(_SLICE, _ROLE, *agg_inputs)


def _assign_slice_ids(
    df: DataFrame, plan: _WindowPlan, boundaries: _SliceBoundaries, how: str
) -> DataFrame:
    """Assign each row a slice ID by binary search over the boundaries, one bit per step."""
    join_condition = F.expr(" AND ".join(f"{name} <=> _cut_{name}" for name in plan.by))
    sliced = df.join(F.broadcast(boundaries.table), join_condition, how).withColumn(
        _SLICE, F.lit(0)
    )
    sort_key = F.struct(*plan.order)
    slice_id = F.col(_SLICE)
    for bit in reversed(range(boundaries.most_per_group.bit_length())):
        candidate_id = slice_id + (1 << bit)
        is_past_boundary = plan.precedes(
            F.try_element_at(_SLICE_ENDS, candidate_id), sort_key
        )
        sliced = sliced.withColumn(
            _SLICE, F.when(is_past_boundary, candidate_id).otherwise(slice_id)
        )
    return sliced


def _with_overlap_rows(sliced: DataFrame, plan: _WindowPlan) -> DataFrame:
    """Tag rows with their role, and copy each slice's trailing rows into the next slice."""
    if not plan.depth:
        return sliced.withColumn(_ROLE, F.lit(_OWN_ROW))
    is_overlap = ~plan.precedes(F.struct(*plan.order), F.get(_LEAD_IN_STARTS, _SLICE))
    roles = F.when(is_overlap, F.lit([_OWN_ROW, _LEAD_IN_ROW])).otherwise(
        F.lit([_OWN_ROW])
    )
    target_slice = F.expr(f"{_SLICE} + int({_ROLE} = {_LEAD_IN_ROW})")
    return sliced.withColumn(_ROLE, F.explode(roles)).withColumn(_SLICE, target_slice)


def _compute_slice_offsets(oversized_groups: DataFrame, plan: _WindowPlan) -> DataFrame:
    """Return one seed row per slice with the other slices' contribution to each aggregate."""
    window = Window.partitionBy(*plan.by).orderBy(_SLICE)
    aggregates = {f"_term_{name}": agg for name, agg in plan.totals.items()}

    def compute_offset(col_name: str, agg: WindowAggregate) -> Column:
        if agg.frame == _UNBOUNDED_FRAME:
            return F.sum(col_name).over(
                window.rowsBetween(*_UNBOUNDED_FRAME)
            ) - F.zeroifnull(col_name)
        return agg.aggregate(col_name).over(window.rowsBetween(*_EXCLUSIVE_FRAME))

    offsets = {
        col_name: compute_offset(col_name, agg) for col_name, agg in aggregates.items()
    }
    return (
        oversized_groups.groupBy(*plan.by, _SLICE)
        .agg(
            *(
                agg.aggregate(agg.value).alias(col_name)
                for col_name, agg in aggregates.items()
            )
        )
        .withColumns({**offsets, _ROLE: F.lit(_SEED_ROW)})
    )
