"""Repair chat transcripts with minimum-cost edits so that user and assistant turns alternate.

Spark sorts each conversation, flags faulty rows and splits it into *segments* of bounded size.
``edit_paths`` then plans the edits from one byte per row. Most conversations fit in one segment.
For longer ones, segments are first solved in parallel for every pair of start and end states, and
only these 4x4 summaries are shuffled to a single task, which selects the boundary states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank.llm import edit_paths
from shelfrank.llm.arrays import as_lists, pack, unpack
from shelfrank.llm.columns import (
    Arrays,
    sha256_digest,
    helper_name,
    sort_by_field,
    with_arrow_columns,
    with_struct_fields,
)
from shelfrank.llm.edit_paths import (
    EDITS,
    STATES,
    EditCosts,
    EditPaths,
    select_best_end_state,
    chain_runs,
)
from shelfrank.operators.groups import Groups, transform_by_group_size
from shelfrank.sources.scratch import materialize

SEGMENT_KEYS = ["conversation", "segment"]
FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
# Role initials in speaker code order, and the pairs of roles allowed on adjacent rows.
ROLE_INITIALS = ("s", "u", "a")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# Each row counts as at least this many bytes, so a segment's byte limit also caps its row count.
MIN_ROW_BYTES = 1024
ROWS_PER_BATCH = 8192
PLAN_SCHEMA = (
    "cost long, steps array<struct<edit: string, row: long, answers: boolean>>"
)


def _with_faults(turns: DataFrame) -> DataFrame:
    """Add each row's ``fault``, ``start`` and ``end`` byte offsets, and conversation ``size``."""
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    df = turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        role,
        text,
        F.struct("*").dropFields("role", "text").alias("others"),
        F.greatest(F.octet_length(text), F.lit(MIN_ROW_BYTES)).alias("n_bytes"),
        F.monotonically_increasing_id().alias("tie"),
    )

    def add_offsets(df: DataFrame, conversations: Groups) -> DataFrame:
        sort_keys = ["turn", "role", "text", "tie"]
        row_bytes = F.col("n_bytes")
        df = conversations.with_running(df, sort_keys, row_bytes, "end")
        df = conversations.with_aggregates(df, {"size": F.sum(row_bytes)})
        utterances = type(conversations)("conversation", "role", "digest")
        df = df.withColumn("digest", sha256_digest("text"))
        return utterances.with_aggregates(df, {"first_end": F.min("end")})

    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    checks = (
        last_char == "",
        F.col("first_end") < F.col("end"),
        ~last_char.isin(*SENTENCE_ENDS),
    )
    return transform_by_group_size(df, ["conversation"], add_offsets).withColumns(
        {
            "fault": F.coalesce(
                *(F.when(check, fault) for check, fault in zip(checks, FAULTS))
            ),
            "start": F.col("end") - F.col("n_bytes"),
        }
    )


def _build_segments(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Group turns into segments with their ``rows``, encoded ``kinds`` and report statistics."""
    initial = F.substring("role", 1, 1)
    status = (
        F.when(F.col("fault").isNull(), edit_paths.SOUND)
        .when(F.col("fault") == "truncated", edit_paths.TRUNCATED)
        .otherwise(edit_paths.UNUSABLE)
    )
    kind = (
        F.array_position(F.lit(list(ROLE_INITIALS)), initial)
        + edit_paths.N_SPEAKERS * status
    )
    row = F.struct(
        "start",
        "role",
        "text",
        "others",
        initial.alias("initial"),
        F.char(kind).alias("kind"),
    )
    segment = F.expr(f"start DIV {segment_bytes}").alias("segment")
    segments = (
        _with_faults(turns)
        .groupBy("conversation", segment)
        .agg(
            sort_by_field(F.collect_list(row), "start").alias("rows"),
            F.bool_or(F.col("end") == F.col("size")).alias("is_last"),
            F.min("turn").alias("least_turn"),
            F.max("turn").alias("greatest_turn"),
            F.size(F.collect_set("turn")).alias("n_turns"),
            *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
        )
    )
    return segments.withColumns(
        {
            "kinds": F.array_join("rows.kind", ""),
            "initials": F.col("rows.initial"),
            "is_whole": F.col("is_last") & (F.col("segment") == 0),
        }
    )


def _solve(costs: EditCosts, kinds: pa.Array, is_last: pa.Array) -> EditPaths:
    return EditPaths(*unpack(kinds), is_last.to_numpy(zero_copy_only=False), costs)


def _summarize(costs: EditCosts, kinds: pa.Array, is_last: pa.Array) -> Arrays:
    paths = _solve(costs, kinds, is_last)
    summaries = np.stack([paths.costs, paths.ranks], axis=1)
    return [pack(summaries.ravel(), np.arange(len(kinds) + 1) * summaries[0].size)]


def _chain_segments(segments: pa.Table) -> pa.Table:
    segments = segments.sort_by("segment")
    summaries = unpack(segments["summary"], np.float64)[0].reshape(
        -1, 2, len(STATES), len(STATES)
    )
    states = chain_runs(summaries[:, 0], summaries[:, 1])
    chained = segments.select(SEGMENT_KEYS).append_column("before", [states[:-1]])
    return chained.append_column("after", [states[1:]])


def _plan_edits(
    costs: EditCosts, kinds: pa.Array, is_last: pa.Array, *given: pa.Array
) -> Arrays:
    """Plan edits between the ``given`` start and end states, or for whole conversations if none."""
    paths = _solve(costs, kinds, is_last)
    segment_idx = np.arange(len(kinds))
    if given:
        before, after = (states.to_numpy() for states in given)
    else:
        before = np.full(len(segment_idx), edit_paths.OPENING)
        after = select_best_end_state(
            paths.costs[segment_idx, before], paths.ranks[segment_idx, before]
        )
    edits, rows, states, bounds = paths.walk(before, after)
    fields = [pa.array(EDITS).take(edits), rows, states == edit_paths.ASKED]
    steps = pa.StructArray.from_arrays(fields, ["edit", "row", "answers"])
    return paths.costs[segment_idx, before, after].astype(np.int64), as_lists(
        steps, bounds
    )


def _apply_solver(
    segments: DataFrame, solver: partial, output_ddl: str, *extra_cols: str
) -> DataFrame:
    inputs = map(F.col, ("kinds", "is_last", *extra_cols))
    return with_arrow_columns(
        segments, solver, output_ddl, *inputs, chunk_size=ROWS_PER_BATCH
    )


def _retained_steps() -> Column:
    return F.filter("steps", lambda step: step["edit"] != EDITS[edit_paths.DELETE])


def _plan_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Plan edits for multi-segment conversations, adding each segment's repaired ``first_turn``."""
    parts = parts.select(*SEGMENT_KEYS, "kinds", "is_last")
    summaries = _apply_solver(parts, partial(_summarize, costs), "summary binary")
    schema = parts.selectExpr(
        *SEGMENT_KEYS, "int(NULL) AS before", "int(NULL) AS after"
    ).schema
    conversations = summaries.select(*SEGMENT_KEYS, "summary").groupBy("conversation")
    chained = parts.join(
        conversations.applyInArrow(_chain_segments, schema), SEGMENT_KEYS
    )
    plans = _apply_solver(
        chained, partial(_plan_edits, costs), PLAN_SCHEMA, "before", "after"
    )
    plans = materialize(plans.select(*SEGMENT_KEYS, "cost", "steps"), "plans")
    running_total = F.sum("n").over(
        Window.partitionBy("conversation").orderBy("segment")
    )
    sizes = plans.select(*SEGMENT_KEYS, F.size(_retained_steps()).alias("n"))
    return plans.join(
        sizes.select(*SEGMENT_KEYS, (running_total - F.col("n")).alias("first_turn")),
        SEGMENT_KEYS,
    )


def _repaired_rows() -> Column:
    def apply_edit(step: Column) -> Column:
        edit = step["edit"]
        source = F.when(
            edit != EDITS[edit_paths.INSERT], F.get("rows", step["row"].cast("int"))
        )
        expected_role = F.when(step["answers"], "assistant").otherwise("user")
        return F.struct(
            F.when(edit == EDITS[edit_paths.KEEP], source["role"])
            .otherwise(expected_role)
            .alias("role"),
            F.coalesce(source["text"], F.lit("")).alias("text"),
            edit.alias("edit"),
            source["others"].alias("others"),
        )

    return F.transform(_retained_steps(), apply_edit)


def _join_parts(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge sorted segments per conversation, hashing incrementally to avoid buffering its text."""
    parts = (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for conversation, conversation_parts in groupby(parts, itemgetter("conversation")):
        cost = 0
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for part in conversation_parts:
            cost += part["cost"]
            audits.append(part["audit"])
            if part["transcript"]:
                digest.update(separator + part["transcript"])
                separator = b"\n"
        values = (conversation, cost, "".join(audits), digest.hexdigest())
        yield pa.record_batch([[value] for value in values], schema=schema)


@dataclass(frozen=True)
class Repair:
    """Edit plans for single-segment (``whole``) and multi-segment (``parts``) conversations."""

    whole: DataFrame
    parts: DataFrame

    @property
    def segments(self) -> DataFrame:
        return self.whole.unionByName(self.parts)

    def turns(self) -> DataFrame:
        """Return the repaired rows with ``turn`` renumbered from 0, plus ``edit`` and ``old_turn``.

        Inserted rows have empty text and nulls in all passthrough columns.
        """
        temp_col = helper_name("turn")
        df = self.segments.select(
            "*", F.posexplode(_repaired_rows()).alias("index", "new")
        )
        repaired = F.expr(
            "struct(conversation.conv_id, first_turn + index AS turn, new.role, new.text, new.edit,"
            " new.others.turn AS old_turn)"
        )
        return with_struct_fields(
            df.select("new.others.*", repaired.alias(temp_col)), F.col(temp_col)
        ).drop(temp_col)

    def _findings(self) -> DataFrame:
        def is_illegal_transition(first: Column, second: Column) -> Column:
            return ~F.concat(first, second).isin(*VALID_ROLE_TRANSITIONS)

        illegal_flags = F.zip_with(
            "initials",
            F.slice("initials", 2, F.size("initials")),
            is_illegal_transition,
        )
        segment_stats = self.segments.select(
            *SEGMENT_KEYS,
            *FAULTS,
            "least_turn",
            "greatest_turn",
            "n_turns",
            F.size(F.filter(illegal_flags, lambda flag: flag)).alias("n"),
            F.element_at("initials", 1).alias("first"),
            F.element_at("initials", -1).alias("last"),
        )
        window = Window.partitionBy("conversation").orderBy("segment")
        with_boundary_flags = segment_stats.withColumns(
            {
                "clashes": is_illegal_transition(
                    F.lag("last").over(window), F.col("first")
                ),
                "shares_turn": F.lag("greatest_turn").over(window)
                == F.col("least_turn"),
            }
        )
        span = F.max("greatest_turn").cast("decimal(20, 0)") - F.min("least_turn") + 1
        gaps = F.coalesce(span - F.sum("n_turns") + F.count_if("shares_turn"), F.lit(0))
        return with_boundary_flags.groupBy("conversation").agg(
            gaps.try_cast("long").alias("gaps"),
            *(F.sum(fault).alias(fault) for fault in FAULTS),
            (F.sum("n") + F.count_if("clashes")).alias("illegal"),
        )

    def _outcomes(self) -> DataFrame:
        lines = F.transform(
            _repaired_rows(), lambda row: F.concat_ws(":", row.role, row.text)
        )
        output_cols = [
            *SEGMENT_KEYS,
            "cost",
            F.array_join("steps.edit", "").alias("audit"),
            F.array_join(lines, "\n").cast("binary").alias("transcript"),
        ]
        whole = self.whole.select(*output_cols).select(
            "conversation",
            "cost",
            "audit",
            F.sha2("transcript", 256).alias("repaired_sha256"),
        )
        parts = self.parts.select(*output_cols).repartition("conversation")
        merge = partial(_join_parts, to_arrow_schema(whole.schema))
        return whole.union(
            parts.sortWithinPartitions(*SEGMENT_KEYS).mapInArrow(merge, whole.schema)
        )

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` with fault counts, edits and a digest of the result.

        ``gaps`` counts missing turn numbers between the minimum and maximum, and is null on 64-bit
        overflow. ``blank``, ``duplicate`` and ``truncated`` count rows, and ``illegal`` counts
        invalid role transitions. ``audit`` is the edit script and ``cost`` is its total cost.
        ``repaired_sha256`` hashes the ``role:text`` lines. SHA-256 is sequential, so this is the
        only column for which a single task must read an entire conversation.
        """
        joined = self._findings().join(self._outcomes(), "conversation")
        return joined.select("conversation.conv_id", *joined.columns[1:])


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_bytes: int = 4 << 20
) -> Repair:
    """Plan minimum-cost edits for ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Rows are kept (K), reassigned to user or assistant (R) or deleted (D), and empty turns may be
    inserted (I), so that the role initials match ``(s?(ua)+)?``. Cost ties are broken by the
    lexicographically smallest edit script. Each row is flagged with the first fault that applies,
    if any: *blank* (only ASCII whitespace), *duplicate* (same role and text as an earlier row) or
    *truncated* (no trailing ``.``, ``!`` or ``?``). Blank and duplicate rows are always deleted.

    Rows are ordered by turn, nulls first, then by role and text. A null role or text is treated as
    a single space, and rows with a null ``conv_id`` form one conversation. Texts are never split,
    so each must fit in task memory. ``segment_bytes`` bounds the other data a task holds and does
    not affect the result.
    """
    segments = materialize(_build_segments(turns, segment_bytes), "segments")
    whole = _apply_solver(
        segments.where("is_whole"), partial(_plan_edits, costs), PLAN_SCHEMA
    )
    whole = whole.withColumn("first_turn", F.lit(0).cast("long"))
    parts = segments.where("NOT is_whole")
    if parts.isEmpty():
        return Repair(whole, whole.limit(0))
    return Repair(whole, parts.join(_plan_parts(parts, costs), SEGMENT_KEYS))
