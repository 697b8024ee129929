"""Recurrences, in which each row's result depends on the state from the previous row.

Window functions cannot express these, so a NumPy step function runs over sorted Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, lit, row_number

from millrace.operators.blocks import BLOCK, FIRST_BLOCK, Blocks
from millrace.operators.shipping import register_pickle_by_value
from millrace.scratch import materialize, scratch_scope

register_pickle_by_value(__name__)

# None is the initial state of a group.
State = tuple[float, ...] | None
# Takes consecutive values and an initial state; returns one result per value and the final state.
Step = Callable[[np.ndarray, State], tuple[np.ndarray, State]]


def with_recurrence(
    blocks: Blocks, value: str | Sequence[str], step: Step, name: str
) -> DataFrame:
    """Apply ``step`` to each group in order and add the results as the double column ``name``.

    Blocks run in parallel, but the results match a single sequential pass. NaN results become
    null. If ``value`` is a list of columns, ``step`` receives them as a matrix.
    """
    initial_states = (
        _resolve_initial_states(blocks, value, step) if blocks.any_split else {}
    )
    df = blocks.rows.drop(FIRST_BLOCK)
    schema = df.drop(BLOCK).withColumn(name, lit(None).cast("double")).schema
    map_func = partial(
        _append_results, value=value, step=step, name=name, entering=initial_states
    )
    return _partition_and_sort(df, [*blocks.keys, BLOCK], blocks.order).mapInArrow(
        map_func, schema
    )


def _partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Partition and sort the rows by block, flagging each block's first row in ``_opens``."""
    is_first_row = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)) == 1
    )
    return df.withColumn("_opens", is_first_row).sortWithinPartitions(
        *keys, *order_cols
    )


def _run(
    batches: Iterator[pa.RecordBatch],
    value: str | Sequence[str],
    step: Step,
    entering: Mapping[int, State],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, dict[int, State]]]:
    """Yield each sorted batch with its results and the latest state of each block in it."""
    state = None
    for batch in batches:
        if isinstance(value, str):
            values = batch[value].to_numpy()
        else:
            values = np.column_stack([batch[name] for name in value])
        block_ids = batch[BLOCK].to_numpy()
        is_first = batch["_opens"].to_numpy(zero_copy_only=False)
        bounds = np.union1d(np.flatnonzero(is_first), [0, len(values)])
        results, block_states = np.empty(len(values)), {}
        for start, end in zip(bounds, bounds[1:]):
            if is_first[start]:
                state = entering.get(block_ids[start])
            results[start:end], state = step(values[start:end], state)
            block_states[int(block_ids[start])] = state
        yield batch, results, block_states


def _append_results(
    batches: Iterator[pa.RecordBatch], name: str, **how
) -> Iterator[pa.RecordBatch]:
    for batch, results, _ in _run(batches, **how):
        output_batch = batch.drop_columns([BLOCK, "_opens"])
        yield output_batch.append_column(name, pa.array(results, from_pandas=True))


def _compute_final_states(
    batches: Iterator[pa.RecordBatch], **how
) -> Iterator[pa.RecordBatch]:
    states = {}
    for *_, block_states in _run(batches, **how):
        states |= block_states
    if states:
        yield pa.record_batch(
            {"block": list(states), "state": list(map(list, states.values()))}
        )


def _resolve_initial_states(
    blocks: Blocks, value: str | Sequence[str], step: Step
) -> dict[int, State]:
    """Find the initial state of each block in a split group by fixed-point iteration.

    All blocks run in parallel from a speculative state, and rerun if it differs from the previous
    block's final state. If the recurrence decays or resets, a long block's final state does not
    depend on its initial state, so two passes are usually enough to converge. Each pass resolves
    at least one more block per group, which guarantees termination.
    """
    value_cols = [value] if isinstance(value, str) else value
    with scratch_scope():
        df = materialize(
            blocks.split_rows.select(FIRST_BLOCK, BLOCK, *blocks.order, *value_cols)
        )
        ordered_blocks = sorted(df.select(FIRST_BLOCK, BLOCK).distinct().collect())
        transitions: dict[tuple[int, State], State] = {}
        latest_states: dict[int, State] = {}
        while True:
            initial_states, carry = {}, {}
            for group, block in ordered_blocks:
                initial_states[block] = carry.get(group)
                carry[group] = transitions.get(
                    (block, initial_states[block]), latest_states.get(block)
                )
            pending = dict(initial_states.items() - transitions.keys())
            if not pending:
                return initial_states
            for block, state in _run_blocks(df, blocks, value, step, pending):
                transitions[block, pending[block]] = latest_states[block] = tuple(state)


def _run_blocks(
    df: DataFrame,
    blocks: Blocks,
    value: str | Sequence[str],
    step: Step,
    entering: Mapping[int, State],
) -> list:
    """Run the blocks in ``entering`` from their initial states and collect their final states."""
    block_ids = df.sparkSession.createDataFrame(pa.table({BLOCK: list(entering)}))
    sorted_df = _partition_and_sort(
        df.join(broadcast(block_ids), BLOCK, "left_semi"), [BLOCK], blocks.order
    )
    map_func = partial(_compute_final_states, value=value, step=step, entering=entering)
    return sorted_df.mapInArrow(map_func, "block bigint, state array<double>").collect()
